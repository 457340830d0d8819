"""Test operators against brute-force results, with settings that trigger hot-key paths on small inputs."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import reduce
from itertools import accumulate, pairwise

import pytest

from tests.rows import day
from tests.support import sorted_rows
from viewmart.operators import components, cooccurrence
from viewmart.operators.components import connected_components
from viewmart.operators.constraints import audit_constraints
from viewmart.operators.cooccurrence import top_cooccurring_items
from viewmart.operators.cover import greedy_cover
from viewmart.operators.edit_distance import nearest_entries
from viewmart.operators.merge import collapse_loads, upsert
from viewmart.operators.ordered import detect_state_changes, with_rank_positions
from viewmart.operators.ranking import top_with_total
from viewmart.operators.similarity import similar_pairs
from viewmart.schemas import Table


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            substitution_cost = prev_costs[column] + (source_char != target_char)
            costs.append(
                min(substitution_cost, prev_costs[column + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


def add_typos(rng: random.Random, text: str, num_edits: int, alphabet: str) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


def generate_random_links(seed: int, hubs: int) -> list[tuple]:
    rng = random.Random(seed)
    items = [str(i) for i in range(70)]
    links = [(rng.choice(items), rng.randrange(100, 160)) for _ in range(150)]
    for hub in range(hubs):
        links += [(item, hub) for item in rng.sample(items, 60 // (1 + hub % 9))]
    return links + links[:20] + [(None, 1), ("1", None)]


def group_members_by_item(links: list[tuple]) -> dict[str, set]:
    members_by_item = defaultdict(set)
    for item, member in links:
        if item is not None and member is not None:
            members_by_item[item].add(member)
    return members_by_item


@pytest.mark.parametrize(
    ("stem", "alphabet", "lengths", "bucket_size"),
    [
        ("", "abcdefé🎮", (0, 12), 24),
        ("", "abcdefghijklmnopqrst", (1, 4), 0),
        ("", "ab", (6, 14), 0),
        ("the endless series, part ", "0123456789", (2, 5), 2),
    ],
    ids=["mixed", "tiny", "dense", "series"],
)
def test_nearest_entries_match_brute_force(frame, stem, alphabet, lengths, bucket_size):
    rng = random.Random(alphabet)
    names = [
        stem + "".join(rng.choices(alphabet, k=rng.randrange(*lengths)))
        for _ in range(120)
    ]
    entries = [(name, str(i)) for i, name in enumerate(names)]
    queries = {
        add_typos(rng, name, rng.randrange(5), alphabet + "xyz") for name in names * 2
    }
    nearest = {
        q: min((edit_distance(q, name), key) for name, key in entries) for q in queries
    }

    result_df = nearest_entries(
        frame([(query,) for query in queries], query="string"),
        frame(entries, entry="string", id="string"),
        bucket_size,
    )
    assert sorted_rows(result_df) == sorted(
        (query, key, distance)
        for query, (distance, key) in nearest.items()
        if distance <= 2
    )


def test_similar_pairs_have_exact_scores_and_oversized_buckets_drop_no_pairs(frame):
    rng = random.Random(3)
    prefixes = ["the+broken+derby+of+", "dr+", "", "🎮+endless+orchard+remastered+"]
    names = {
        rng.choice(prefixes) + "".join(rng.choices("abcdefgh", k=7)) for _ in range(150)
    }
    names |= {"ab", "abc", "abcabc"}
    titles = {
        add_typos(rng, name, rng.randrange(4), "xyz") for name in sorted(names)
    } | {"bcabca"}

    def jaccard(*texts: str) -> float:
        left, right = (
            {text[i : i + 3] for i in range(len(text) - 2)} for text in texts
        )
        return len(left & right) / max(len(left | right), 1)

    scores = {(title, name, jaccard(title, name)) for title in titles for name in names}
    expected = {pair for pair in scores if pair[2] >= 0.6}
    input_dfs = [
        frame([(text,) for text in side], text="string") for side in (titles, names)
    ]
    baseline = sorted_rows(similar_pairs(*input_dfs, 0.6, bucket_size=1000))

    assert len(set(baseline)) == len(baseline) >= 0.95 * len(expected)
    assert {pair for pair in expected if pair[2] == 1} <= set(baseline) <= expected
    assert sorted_rows(similar_pairs(*input_dfs, 0.6, bucket_size=0)) == baseline
    assert sorted_rows(similar_pairs(*input_dfs, 0.6, bucket_size=2)) == baseline


def brute_force_top_four(links: list[tuple]) -> list[tuple]:
    members_by_item = group_members_by_item(links)
    expected = []
    for item, members in members_by_item.items():
        overlaps = sorted(
            (-len(members & other_members), other)
            for other, other_members in members_by_item.items()
        )
        top = [(-count, other) for count, other in overlaps if count and other != item][
            :4
        ]
        expected += [
            (item, rank, other, count, count / len(members | members_by_item[other]))
            for rank, (count, other) in enumerate(top, start=1)
        ]
    return sorted(expected)


@pytest.mark.parametrize(("hubs", "tile"), [(0, 128), (1, 20), (6, 8), (80, 2)])
def test_top_cooccurring_items_match_brute_force(frame, hubs, tile):
    links = generate_random_links(hubs, hubs)
    result_df = top_cooccurring_items(
        frame(links, item="string", member="bigint"), 4, tile
    )
    assert sorted_rows(result_df) == brute_force_top_four(links)


def test_cooccurrence_with_many_hubs_is_exact_without_generating_all_pairs(
    frame, monkeypatch
):
    rng = random.Random(9)
    items = [str(i) for i in range(2000)]
    popularity = [1 / (1 + rank) for rank in range(len(items))]
    links = {
        (item, hub)
        for hub in range(300)
        for item in rng.choices(items, popularity, k=250)
    }
    candidate_counts = []

    def count_candidates(*args, original=cooccurrence.hub_offers):
        eligible_df, candidates_df = original(*args)
        candidate_counts.append(candidates_df.count())
        return eligible_df, candidates_df

    monkeypatch.setattr(cooccurrence, "hub_offers", count_candidates)
    result_df = top_cooccurring_items(
        frame(links, item="string", member="bigint"), 4, tile=64
    )
    assert sorted_rows(result_df) == brute_force_top_four(links)
    degrees = Counter(hub for _, hub in links)
    assert (
        0 < sum(candidate_counts) < sum(degree**2 for degree in degrees.values()) / 10
    )


@pytest.mark.parametrize(("shortlist", "limit"), [(1, 3), (4, 8), (14, 100)])
def test_greedy_cover_matches_sequential_selection(frame, shortlist, limit):
    links = generate_random_links(shortlist, hubs=2)
    members_by_item, covered, expected = group_members_by_item(links), set(), []
    while len(expected) < limit:
        item = min(
            members_by_item,
            key=lambda item: (-len(members_by_item[item] - covered), item),
        )
        marginal_gain = len(members_by_item[item] - covered)
        if not marginal_gain:
            break
        covered |= members_by_item[item]
        expected.append(
            (
                len(expected) + 1,
                item,
                len(members_by_item[item]),
                marginal_gain,
                len(covered),
            )
        )
    result_df = greedy_cover(
        frame(links, item="string", member="bigint"), limit, shortlist
    )
    assert sorted_rows(result_df) == expected


def test_greedy_cover_breaks_ties_across_shortlist_boundary(frame):
    members_by_item = {"a": [1, 2], "b": [3, 4], "y": [5, 6, 7, 8], "z": [8, 9, 10]}
    links = [
        (item, member)
        for item, members in members_by_item.items()
        for member in members
    ]
    result_df = greedy_cover(
        frame(links, item="string", member="bigint"), limit=4, shortlist=2
    )
    assert [item for _, item, *_ in sorted_rows(result_df)] == ["y", "a", "b", "z"]


@pytest.mark.parametrize("batch_size", [1, 50, 10_000])
def test_connected_components_handle_long_chains_and_hubs(frame, configure, batch_size):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size)})
    chain = list(range(600))
    star = list(range(1000, 1400))
    pair = [2000, 2001]
    edges = [
        *pairwise(chain),
        *((1200, leaf) for leaf in star),
        pair,
        pair[::-1],
        (3000, 3000),
    ]
    nodes_by_component = defaultdict(list)
    edges_df = frame([*edges, (5, None)], node="bigint", neighbour="bigint")
    for node, component in sorted_rows(connected_components(edges_df, 2 * batch_size)):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [chain, star, pair]


def test_connected_components_contract_graph_before_single_partition_step(
    frame, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    original_leaders = components._leaders
    step_stats = []

    def record_step(edges, *args):
        step_stats.append((edges.rdd.getNumPartitions(), edges.count()))
        return original_leaders(edges, *args)

    monkeypatch.setattr(components, "_leaders", record_step)
    edges_df = frame(list(pairwise(range(3000))), node="bigint", neighbour="bigint")
    labels = dict(sorted_rows(connected_components(edges_df)))
    assert list(labels) == list(range(3000)) and len(set(labels.values())) == 1
    (initial_partitions, initial_edge_count), (final_partitions, final_edge_count) = (
        step_stats[0],
        step_stats[-1],
    )
    assert (
        initial_partitions > 1
        and final_partitions == 1
        and final_edge_count < initial_edge_count
    )


def test_rank_positions_handle_full_bigint_range_and_null_groups(frame):
    rng = random.Random(5)
    pool = [
        *range(-3, 4),
        *range(10**6, 10**6 + 9000, 50),
        -(2**63),
        2**63 - 2,
        2**63 - 1,
    ]
    values = [(rng.choice(["a", None]), rng.choice(pool)) for _ in range(900)]
    histogram = [(*key, count) for key, count in Counter(values).items()]
    expected = [
        (
            *(group, value, count),
            sum(
                other_value < value
                for other_group, other_value in values
                if other_group == group
            ),
            sum(other_group == group for other_group, _ in values),
        )
        for group, value, count in histogram
    ]
    df = frame(histogram, kind="string", value="bigint", occurrences="bigint")
    result_df = with_rank_positions(df, ["kind"], "value").select(
        *df.columns, "below", "group_size"
    )
    assert sorted_rows(result_df) == sorted_rows(expected)


def test_state_changes_are_detected_within_and_across_days(frame):
    rng = random.Random(6)
    hours = [datetime(2021, 3, 10) + timedelta(hours=hour) for hour in range(240)]
    observations = [
        (key, timestamp, rng.random() < 0.8)
        for key in range(20)
        for timestamp in sorted(rng.sample(hours, 1 + 3 * key))
    ]
    expected = [
        (key, timestamp, state, (prev_timestamp, prev_state))
        for (prev_key, prev_timestamp, prev_state), (key, timestamp, state) in pairwise(
            observations
        )
        if key == prev_key and state != prev_state
    ]
    df = frame(observations, key="int", moment="timestamp_ntz", state="boolean")
    assert sorted_rows(detect_state_changes(df, "key", "moment", "state")) == expected


def test_top_with_total_sums_all_members_of_large_group(frame):
    rows = [("big", member, member % 5000) for member in range(20_000)] + [
        ("small", 1, 3)
    ]
    total = sum(views for group, _, views in rows if group == "big")
    members_df = frame(rows, game="string", member="int", views="bigint")
    assert sorted_rows(top_with_total(members_df, "game", "member", "views", 2)) == [
        ("big", 4999, 4999, total, 1),
        ("big", 9999, 4999, total, 2),
        ("small", 1, 3, 3, 1),
    ]


def test_upsert_updates_only_specified_columns_even_when_null(frame):
    schema = {"key": "int", "views": "int", "game": "string"}
    existing_df = frame([(1, 8, None), (2, 5, "b")], **schema)
    incoming_df = frame([(1, None, "x"), (3, 7, "c")], **schema)
    merged_df = upsert(existing_df, incoming_df, "key", ["views"])
    assert sorted_rows(merged_df) == [(1, None, None), (2, 5, "b"), (3, 7, "c")]


def test_collapsed_loads_match_sequential_upserts_and_replay_is_idempotent(frame):
    rng = random.Random(7)
    schema = {"key": "int", "views": "int", "game": "string", "last_load_date": "date"}

    def make_load(load_date):
        keys = rng.sample(range(20), 10)
        values = ([1, 2, None], ["a", "b", None])
        return frame(
            [(key, *map(rng.choice, values), load_date) for key in keys], **schema
        )

    def merge(existing_df, incoming_df):
        return upsert(existing_df, incoming_df, "key", ["views"])

    existing_df = make_load(None)
    loads = [make_load(day(day_number)) for day_number in (1, 2, 3)]
    *_, sequential_df = accumulate(loads, merge, initial=existing_df)
    backlog_df = reduce(lambda acc, df: acc.union(df), loads)
    collapsed_df = merge(
        existing_df, collapse_loads(backlog_df, "key", "last_load_date", ["views"])
    )
    assert (
        sorted_rows(collapsed_df)
        == sorted_rows(sequential_df)
        == sorted_rows(merge(collapsed_df, loads[0]))
    )


def test_audit_counts_are_correct_with_duplicate_and_null_parent_keys(frame):
    parent = Table(
        "parent", {"id": "int", "name": "string"}, key=("id",), not_null=("name",)
    )
    child = Table("child", {"own": "int", "id": "int"}, key=("own",), parents=(parent,))
    tables = {
        parent: frame([(1, "a"), (1, None), (None, "b"), (2, "c")], **parent.columns),
        child: frame([(1, 1), (2, None), (3, 9), (4, 9), (5, 2)], **child.columns),
    }
    assert sorted_rows(audit_constraints(tables)) == [
        ("child", "foreign_key", "id", 5, 2, False),
        ("child", "primary_key", "own", 5, 0, True),
        ("parent", "not_null", "name", 4, 1, False),
        ("parent", "primary_key", "id", 4, 3, False),
    ]
