"""Split conversations into windows that fit a token budget.

Each window boundary depends on the previous one, so turns are scanned sequentially. The scan runs
within sections of a bounded number of turns, which spreads a very long conversation across many
tasks at the cost of one partially filled window per section. The texts are shuffled once.
"""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    array_position,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    get,
    greatest,
    length,
    lit,
    pmod,
    posexplode,
    regexp_count,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from viewmart.llm.chat.template import END, escape_control_tokens, header
from viewmart.llm.columns import let, prefix_scan, span
from viewmart.operators.skew import skew_join

# Template overhead per turn: two control tokens and two newlines.
TEMPLATE_TOKENS = 4

_MAX_TURN = 2**63 - 1
# Origin of a turn within a section. The values also define the sort order of its turns.
_SYSTEM, _HISTORY, _OWN = range(3)


def estimate_tokens(text: Column) -> Column:
    """Estimate the subword token count: one per symbol and one per four letters or digits."""
    return regexp_count(text, lit(r"[\p{L}\p{N}]{1,4}|\S"))


class WindowConfig(NamedTuple):
    """Token budget per window, limits on repeated history, and number of turns per section."""

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256
    section_turns: int = 256


def format_windows(
    turns: DataFrame,
    budget: WindowConfig = WindowConfig(),
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` as windows of whole turns.

    Each turn is new in exactly one window. Before its new turns, a window repeats the leading
    system turn of the conversation, if any, and as much recent history as fits. ``loss_spans``
    holds the code point ranges of the new assistant texts, so no target is trained on twice.
    Returns the sort keys ``conv_id``, ``section`` and ``window``, along with ``text``,
    ``loss_spans``, ``n_repeated`` (in turns) and ``n_tokens``. Nothing is truncated: an oversized
    turn gets its own window, whose ``n_tokens`` exceeds the budget.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by
    role and text; duplicate rows are kept. Rows with a null id form one conversation. Other columns
    are ignored.
    """
    if not 0 <= budget.history_turns <= budget.section_turns:
        raise ValueError("history_turns must lie between 0 and section_turns")
    normalized_df = turns.select(
        struct("conv_id").alias("conversation"),
        coalesce(col("turn").cast("long"), lit(_MAX_TURN)).alias("turn"),
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    token_count = (
        TEMPLATE_TOKENS
        + count_tokens(col("role"))
        + count_tokens(escape_control_tokens(col("text")))
    )
    turn_struct = struct(
        "origin", "turn", "role", "text", token_count.cast("long").alias("tokens")
    )
    sections_df = (
        _assign_sections(normalized_df, budget)
        .groupBy("conversation", "section")
        .agg(
            sort_array(collect_list(turn_struct)).alias("turns"),
            F.max("origin").alias("newest"),
        )
        .filter(col("newest") == _OWN)
    )
    windows = posexplode(_build_windows(col("turns"), budget)).alias(
        "window", "content"
    )
    windows_df = sections_df.select("conversation.conv_id", "section", windows)
    return windows_df.select("conv_id", "section", "window", "content.*")


def _assign_sections(turns: DataFrame, budget: WindowConfig) -> DataFrame:
    """Bucket turns into sections by turn number and copy them to sections that use them as context."""
    size = budget.section_turns
    bucketed_df = turns.withColumn(
        "section", expr(f"turn div {size} - int(turn % {size} < 0)")
    )
    history_df = bucketed_df.filter(
        pmod("turn", lit(size)) >= size - budget.history_turns
    )
    history_df = history_df.filter(col("turn") < _MAX_TURN).withColumn(
        "section", expr("section + 1")
    )

    turn_struct = struct("turn", "role", expr("if(role = 'system', text, '') AS text"))
    first_turns_df = bucketed_df.groupBy("conversation").agg(
        F.min(turn_struct).alias("opening")
    )
    system_df = skew_join(
        bucketed_df.select("conversation", "section").distinct(),
        first_turns_df.filter("opening.role = 'system'"),
        "conversation",
    ).select("conversation", "section", "opening.*")
    return (
        bucketed_df.withColumn("origin", lit(_OWN))
        .unionByName(history_df.withColumn("origin", lit(_HISTORY)))
        .unionByName(system_df.withColumn("origin", lit(_SYSTEM)))
    )


def _build_windows(sorted_turns: Column, budget: WindowConfig) -> Column:
    first = sorted_turns[0]
    second = get(sorted_turns, 1)
    system_count = (first["origin"] == _SYSTEM).cast("int")
    has_duplicate_system = (system_count == 1) & (
        first.dropFields("origin") == second.dropFields("origin")
    )

    def render_windows(turns: Column, prefix_sums: Column) -> Column:
        section = _Section(turns, prefix_sums, system_count, budget)
        return let(
            section.openings(),
            lambda window_starts: transform(
                window_starts,
                lambda window_start, i: section.render(
                    window_start, get(window_starts, i + 1)
                ),
            ),
        )

    def split_section(turns: Column) -> Column:
        prefix_sums = prefix_scan(
            array_prepend(turns["tokens"], lit(0).cast("long")), operator.add
        )
        return let(prefix_sums, lambda sums: render_windows(turns, sums))

    return let(
        F.slice(
            sorted_turns, 1 + has_duplicate_system.cast("int"), F.size(sorted_turns)
        ),
        split_section,
    )


class _Section(NamedTuple):
    """Sorted turns, their token prefix sums, and a 0/1 flag for a retained leading system turn."""

    turns: Column
    sums: Column
    retained: Column
    budget: WindowConfig

    def openings(self) -> Column:
        """Return the indices of each window's ``first`` new turn and the start of its ``history``."""
        first_new = array_position(self.turns["origin"], _OWN).cast("int") - 1
        indices = sequence(first_new, F.size(self.turns) - 1)

        def add_turn(acc: Column, index: Column) -> Column:
            fits = (
                self._cost(element_at(acc, -1)["history"], index + 1)
                <= self.budget.tokens
            )
            return when(fits, acc).otherwise(array_append(acc, self._open(index)))

        remaining = F.filter(
            indices, lambda index: index > greatest(first_new, self.retained)
        )
        return aggregate(remaining, array(self._open(first_new)), add_turn)

    def render(self, window_start: Column, next_window_start: Column) -> Column:
        start = window_start["history"]
        end = coalesce(next_window_start["first"], F.size(self.turns))
        n_repeated = self.retained + window_start["first"] - start

        def format_turn(turn: Column) -> Column:
            return struct(
                concat(
                    header(turn["role"]), escape_control_tokens(turn["text"]), lit(END)
                ).alias("whole"),
                when(
                    turn["role"] == "assistant",
                    length(escape_control_tokens(turn["text"])),
                ).alias("target"),
            )

        def assemble_window(formatted_turns: Column) -> Column:
            end_offsets = prefix_scan(
                transform(formatted_turns, lambda turn: length(turn["whole"])),
                operator.add,
            )
            target_spans = zip_with(
                formatted_turns,
                end_offsets,
                lambda turn, offset: span(
                    offset - len(END) - turn["target"], offset - len(END)
                ),
            )
            loss_spans = F.filter(
                target_spans, lambda s, i: (i >= n_repeated) & s["start"].isNotNull()
            )
            return struct(
                array_join(formatted_turns["whole"], "").alias("text"),
                loss_spans.alias("loss_spans"),
                n_repeated.alias("n_repeated"),
                self._cost(start, end).alias("n_tokens"),
            )

        system_turns = F.slice(self.turns, 1, self.retained)
        window_turns = concat(system_turns, F.slice(self.turns, start + 1, end - start))
        return let(transform(window_turns, format_turn), assemble_window)

    def _open(self, first_new: Column) -> Column:
        history_end = greatest(first_new, self.retained)

        def fits_budget(start: Column) -> Column:
            history_fits = (
                self._tokens(start, history_end) <= self.budget.history_tokens
            )
            return history_fits & (
                self._cost(start, history_end + 1) <= self.budget.tokens
            )

        candidates = sequence(
            greatest(self.retained, history_end - self.budget.history_turns),
            history_end,
        )
        history_start = coalesce(
            array_min(F.filter(candidates, fits_budget)), history_end
        )
        return struct(first_new.alias("first"), history_start.alias("history"))

    def _cost(self, start: Column, end: Column) -> Column:
        return get(self.sums, self.retained) + self._tokens(start, end)

    def _tokens(self, start: Column, end: Column) -> Column:
        return get(self.sums, end) - get(self.sums, start)
