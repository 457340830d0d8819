"""Validate approximate aggregates against exact results, and models against holdout labels."""

from collections import defaultdict
from statistics import mean

import pyarrow.parquet as pq
import pytest

from tests.rows import START_TIME, make_snapshot
from tests.support import run_duckdb, get_sample_dir, sorted_rows, write_tables
from viewmart.operators.classifier import Classifier
from viewmart.plans.marts.expected_sql import EXACT_REACH
from viewmart.plans.marts.reach import approx_broadcaster_reach
from viewmart.plans.reports.games import approx_view_quantiles
from viewmart.plans.reports.prospects import PROSPECTS, partner_prospect_scores
from viewmart.plans.titles.catalog import similar_title_candidates
from viewmart.plans.titles.expected_sql import (
    ALL_SIMILAR_PAIRS,
    CURRENT_ENTRIES,
    STAGED_TITLES,
)
from viewmart.plans.titles.features import with_pair_features
from viewmart.plans.titles.learned import (
    MATCHER_MODEL,
    learned_title_match,
    train_title_matcher,
)
from viewmart.schemas import CATALOG, SNAPSHOTS, TITLE_REVIEWS


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, awkward_folder, empty_folder):
    data_dirs = {
        "sample": get_sample_dir("sf0.01"),
        "awkward": awkward_folder,
        "empty": empty_folder,
    }
    return data_dirs[request.param]


def area_under_roc(labeled_scores: list[tuple[bool, float]]) -> float:
    positives, negatives = (
        [score for label, score in labeled_scores if label is target]
        for target in (True, False)
    )
    return mean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )


def held_out(rows, label_col: str) -> list[tuple[bool, float]]:
    labeled_rows = (
        row for row in rows if row["held_out"] and row[label_col] is not None
    )
    return [(row[label_col], row["score"]) for row in labeled_rows]


def test_approx_reach_is_close_to_exact_count(spark, folder):
    estimated = sorted_rows(approx_broadcaster_reach(spark, folder))
    exact = sorted_rows(run_duckdb(folder, EXACT_REACH).fetchall())
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert all(
        abs(a[-1] - b[-1]) <= max(1, 0.05 * b[-1]) for a, b in zip(estimated, exact)
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    query = """SELECT game_title, list(views) FROM stream_snapshots
        WHERE game_title <> '-1' AND views IS NOT NULL GROUP BY ALL"""
    views_by_title = dict(run_duckdb(folder, query).fetchall())
    rows = approx_view_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (key, len(views_by_title[key])) for key in views_by_title
    )
    for title, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in views_by_title[title]
            assert (
                sum(value <= estimate for value in views_by_title[title])
                >= (quantile - 0.005) * count
            )
            assert (
                sum(value < estimate for value in views_by_title[title])
                <= (quantile + 0.005) * count
            )


def test_similar_titles_have_no_false_positives_and_high_recall(spark, folder):
    candidates = sorted_rows(similar_title_candidates(spark, folder))
    exact = set(run_duckdb(folder, ALL_SIMILAR_PAIRS).fetchall())
    assert {pair for pair in exact if pair[-1] == 1} <= set(candidates) <= exact
    assert len(candidates) == len(set(candidates)) >= 0.95 * len(exact)


def test_matcher_distinguishes_game_from_working_title_and_remake(
    spark, warehouse, tmp_path
):
    names = ["Vorund Kiln (working title)", "Vorund Kiln", "Blue Reef", "Blue Reef"]
    titles = [*names[:3], "blue reef"]
    confirmed_matches = {"Blue Reef": "2", "blue reef": "3", "Vorund": "0"}
    tables = {
        CATALOG: [
            {
                "entry_id": i,
                "game_id": str(i),
                "game_name": name,
                "updated_at": START_TIME,
            }
            for i, name in enumerate(names)
        ],
        SNAPSHOTS: [make_snapshot(game_title=title) for title in titles],
        TITLE_REVIEWS: [
            {
                "review_id": review_id,
                "game_title": title,
                "game_id": game_id,
                "is_match": True,
            }
            for review_id, (title, game_id) in enumerate(
                confirmed_matches.items(), start=1
            )
        ],
    }
    source_dir = write_tables(tmp_path / "in", tables)
    warehouse_dir = warehouse.folder.location
    train_title_matcher(spark, get_sample_dir("sf0.01"), warehouse_dir)
    matches_df = learned_title_match(spark, source_dir, warehouse_dir, retrain=False)
    assert dict(matches_df.select("game_title", "game_id").collect()) == dict(
        zip(titles, "0123")
    )


def test_saved_matcher_is_accurate_on_holdout(spark, warehouse, frame):
    rows = train_title_matcher(
        spark, get_sample_dir("sf0.01"), warehouse.folder.location
    ).collect()
    labeled_scores = held_out(rows, "is_match")
    assert area_under_roc(labeled_scores) >= 0.95
    assert mean((score >= 0.5) == label for label, score in labeled_scores) >= 0.9

    release = warehouse.current()
    reported_auc = release.notes[f"{MATCHER_MODEL}_quality"]["area_under_roc"]
    assert reported_auc == pytest.approx(area_under_roc(labeled_scores), abs=0.005)
    expected = {
        "kiln VORUND (speedrun)": True,
        "Vorund Kiln 2": False,
        "Blue Reef": False,
    }
    pairs_df = frame(
        [(title, "Vorund Kiln") for title in expected],
        game_title="string",
        game_name="string",
    )
    scored_df = Classifier.load(release, MATCHER_MODEL).scored(
        with_pair_features(pairs_df)
    )
    assert (
        dict(scored_df.selectExpr("game_title", "score >= 0.5").collect()) == expected
    )


def test_holdout_labels_do_not_leak_into_scores(spark, tmp_path):
    source_dir = get_sample_dir("sf0.001")
    tables = {
        table: pq.read_table(f"{source_dir}/{table.name}.parquet").to_pylist()
        for table in (CATALOG, TITLE_REVIEWS)
    }
    for review in tables[TITLE_REVIEWS]:
        if review["review_id"] % 5 == 0:
            review["is_match"] = not review["is_match"]
    original_scores, flipped_scores = (
        dict(
            train_title_matcher(spark, data_dir).select("review_id", "score").collect()
        )
        for data_dir in (source_dir, write_tables(tmp_path, tables))
    )
    assert flipped_scores == pytest.approx(original_scores, abs=1e-6)


def test_learned_matches_agree_with_holdout_labels(spark):
    sample_dir = get_sample_dir("sf0.01")
    predictions = dict(learned_title_match(spark, sample_dir).drop("score").collect())
    query = f"""SELECT game_title, game_id, is_match, game_name
        FROM title_reviews LEFT JOIN ({CURRENT_ENTRIES}) USING (game_id) WHERE review_id % 5 = 0"""
    confirmed_matches = defaultdict(set)
    false_positive_flags = []
    for title, game_id, is_match, game_name in run_duckdb(sample_dir, query).fetchall():
        if title in predictions and is_match and game_name is not None:
            confirmed_matches[title].add(game_id)
        elif title in predictions and is_match is False:
            false_positive_flags.append(predictions[title] == game_id)
    assert (
        mean(
            predictions[title] in game_ids
            for title, game_ids in confirmed_matches.items()
        )
        >= 0.85
    )
    assert mean(false_positive_flags) <= 0.1


def test_prospect_scores_have_high_auc_and_are_calibrated_on_holdout(spark, warehouse):
    scores_df = partner_prospect_scores(
        spark, get_sample_dir("sf0.01"), warehouse.folder.location
    )
    labeled_scores = held_out(scores_df.collect(), "partner_status")
    assert area_under_roc(labeled_scores) >= 0.8
    assert abs(mean(score - label for label, score in labeled_scores)) <= 0.08
    assert warehouse.current().notes[f"{PROSPECTS}_quality"]["held_out_rows"] == len(
        labeled_scores
    )


def test_saved_models_score_the_same_as_retrained_models(spark, warehouse):
    source_dir = get_sample_dir("sf0.001")
    warehouse_dir = warehouse.folder.location
    train_title_matcher(spark, source_dir, warehouse_dir)
    for job in (partner_prospect_scores, learned_title_match):
        retrained_scores, saved_scores = (
            {
                row[0]: row["score"]
                for row in job(spark, source_dir, warehouse_dir, retrain).collect()
            }
            for retrain in (True, False)
        )
        assert saved_scores == pytest.approx(retrained_scores, abs=1e-4)


@pytest.mark.parametrize("folder", ["awkward", "empty"], indirect=True)
def test_models_score_every_row_of_edge_case_tables(spark, folder):
    def fetch_sorted_keys(query: str) -> list:
        return sorted(row[0] for row in run_duckdb(folder, query).fetchall())

    reviews_query = f"FROM title_reviews JOIN ({CURRENT_ENTRIES}) USING (game_id) WHERE game_name NOT NULL"
    input_queries = {
        partner_prospect_scores: "FROM dim_broadcasters",
        train_title_matcher: reviews_query,
    }
    for job, input_query in input_queries.items():
        scored_rows = job(spark, folder).collect()
        assert sorted(row[0] for row in scored_rows) == fetch_sorted_keys(input_query)
        assert all(0 <= row["score"] <= 1 for row in scored_rows)

    matches = sorted_rows(learned_title_match(spark, folder))
    assert [title for title, _, _ in matches] == fetch_sorted_keys(STAGED_TITLES)
    assert all(
        score is None if game_id is None else score >= 0.5
        for _, game_id, score in matches
    )
