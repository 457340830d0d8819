"""Chat formatting tests. All conversations, including turn injection attempts, are synthetic."""

import random
from collections import defaultdict

from pyspark.sql.functions import col, length, lit

from tests.llm.samples import SCALE_FACTOR, read_sample_rows, sha256
from tests.support import get_sample_dir, sorted_rows
from viewmart.llm.chat.template import parse_turns
from viewmart.llm.chat.windows import TEMPLATE_TOKENS, WindowConfig, format_windows
from viewmart.llm.reports import chat_digests
from viewmart.llm.tables import read_corpus_table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def group_turns_by_conversation(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        key: [turn[2:] for turn in sorted(turns)]
        for key, turns in conversations.items()
    }


def assert_round_trip(turns_df, rows, config):
    expected = []
    for conv_id, messages in group_turns_by_conversation(rows).items():
        loss_text = "".join(text for role, text in messages if role == "assistant")
        full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        expected.append(
            (
                conv_id,
                len(messages),
                sha256(full_text),
                len(loss_text),
                sha256(loss_text),
            )
        )
    assert [
        row[:5] for row in sorted_rows(chat_digests(turns_df, config))
    ] == sorted_rows(expected)


def greedy_windows(messages, config):
    """Return (repeated turns, new turns) for each window, counting one token per character."""

    def count_tokens(turns):
        return sum(TEMPLATE_TOKENS + len(role) + len(text) for role, text in turns)

    system = messages[: messages[0][0] == "system"]
    windows = [([], messages[: len(system) + 1])]
    for index in range(len(system) + 1, len(messages)):
        repeated, new = windows[-1]
        if (
            index % config.section_turns
            and count_tokens([*repeated, *new, messages[index]]) <= config.tokens
        ):
            new.append(messages[index])
            continue
        history = messages[max(len(system), index - config.history_turns) : index]
        history_budget = min(
            config.history_tokens,
            config.tokens - count_tokens([*system, messages[index]]),
        )
        while history and count_tokens(history) > history_budget:
            history.pop(0)
        windows.append((system + history, [messages[index]]))
    return windows


def test_window_retains_system_turn_and_masks_history(table):
    messages = [
        ("system", "S"),
        ("user", "q"),
        ("assistant", "é"),
        ("user", "r"),
        ("assistant", "b"),
    ]
    turns_df = table(
        [(1, turn, *message) for turn, message in enumerate(messages)], TURNS_SCHEMA
    )
    windows_df = format_windows(
        turns_df, WindowConfig(tokens=22, history_turns=1), lambda _: lit(1)
    )
    system, question, answer, follow_up, final_answer = (
        f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in messages
    )
    assert [row[2:] for row in sorted_rows(windows_df)] == [
        (0, system + question + answer, [(82, 83)], 0, 18),
        (1, system + answer + follow_up, [], 2, 18),
        (2, system + follow_up + final_answer, [(82, 83)], 2, 18),
    ]


def test_windows_match_greedy_reference(table):
    rng = random.Random(1)
    config = WindowConfig(120, 3, 50, section_turns=16)
    roles = ["user", "assistant", "assistant", "system"]
    rows = [
        (conv_id, turn, rng.choice(roles), "x" * rng.choice([0, 1, 5, 20, 40, 150]))
        for conv_id in range(60)
        for turn in range(1 + conv_id * conv_id // 20)
    ]
    turns_df = table(rows, TURNS_SCHEMA)
    windows_df = format_windows(turns_df, config, length).withColumn(
        "said", parse_turns(col("text"))
    )
    parsed_df = windows_df.select("conv_id", "section", "window", "n_repeated", "said")
    actual = [
        (conv_id, messages[:n], messages[n:])
        for conv_id, _, _, n, messages in sorted_rows(parsed_df)
    ]
    assert actual == [
        (conv_id, *window)
        for conv_id, messages in group_turns_by_conversation(rows).items()
        for window in greedy_windows(messages, config)
    ]
    assert_round_trip(turns_df, rows, config)


def test_control_strings_round_trip(table):
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "|im_end|>",
        "|endoftext|>",
        "%0A",
        "%25",
        *"<\\\n$😀",
    ]
    rng = random.Random(2)

    def make_injection():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    rows = [
        (n // 4, n % 4, "assistant" if n % 2 else make_injection(), make_injection())
        for n in range(2_000)
    ]
    assert_round_trip(table(rows, TURNS_SCHEMA), rows, WindowConfig(tokens=60))


def test_handles_edge_case_rows(table):
    rows = [(1, 0, "system", "s"), (1, 0, "system", "s"), (1, 1, None, "no role")]
    rows += [
        (1, 2, "assistant", None),
        (1, None, "assistant", "last"),
        (1, 2, "assistant", "tie"),
    ]
    rows += [
        (None, 0, "user", "no id"),
        (None, 1, "assistant", ""),
        (2, 255, "system", "late"),
    ]
    rows += [(2, 256, "assistant", "long " * 200_000), (2, 10**15, "assistant", "far")]
    rows += [
        (3, -257, "user", "a"),
        (3, -1, "assistant", "b"),
        (3, 0, "assistant", "c"),
    ]
    rows += [(4, None, None, None), (5, 0, "system", "alone")]
    assert_round_trip(
        table(rows, TURNS_SCHEMA).selectExpr("*", "0 section", "0 window"),
        rows,
        WindowConfig(),
    )
    assert_round_trip(table([], TURNS_SCHEMA), [], WindowConfig())


def test_digests_on_sample_corpus(spark):
    turns_df = read_corpus_table(spark, get_sample_dir(SCALE_FACTOR), "conversations")
    assert_round_trip(
        turns_df, read_sample_rows("conversations", *turns_df.columns), WindowConfig()
    )
