"""Train and apply a title matcher using human-labeled (title, game) pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from viewmart.operators.classifier import Classifier, is_holdout, publish_model
from viewmart.operators.ranking import first_per_key
from viewmart.operators.skew import skew_join, repartition_across_cores
from viewmart.plans.titles.candidates import candidate_names
from viewmart.plans.titles.catalog import get_named_games, prepare_match_inputs
from viewmart.plans.titles.features import with_pair_features
from viewmart.schemas import CATALOG, STAGING, TITLE_REVIEWS
from viewmart.session import run_concurrently
from viewmart.sources.scratch import materialize
from viewmart.sources.tables import Source, read_tables, get_target_warehouse

MATCHER_MODEL = "title_matcher"
MAPPING_TABLE = "learned_title_games"

_REG_PARAM = 0.01


def train_title_matcher(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Train and save the matcher, record its holdout metrics and score every labeled pair."""
    reviews, catalog = read_tables(spark, source, TITLE_REVIEWS, CATALOG)
    examples = _build_training_examples(reviews, get_named_games(catalog))
    examples = examples.withColumn("held_out", is_holdout("review_id"))
    matcher = Classifier.fit(examples.filter("NOT held_out"), "is_match", _REG_PARAM)
    scored = matcher.scored(examples).select(
        "review_id", "held_out", "is_match", "score"
    )
    publish_model(
        get_target_warehouse(spark, target), MATCHER_MODEL, matcher, scored, "is_match"
    )
    return scored.withColumn("predicted", col("score") >= 0.5)


def learned_title_match(
    spark: SparkSession, source: Source, target: str | None = None, retrain: bool = True
) -> DataFrame:
    """Publish the most likely game for each staged title, or null if its probability is below 0.5.

    If ``retrain`` is false, load the matcher that ``train_title_matcher`` saved to the target.
    """
    warehouse = get_target_warehouse(spark, target)
    snapshots, catalog, reviews = read_tables(
        spark, source, STAGING, CATALOG, TITLE_REVIEWS
    )
    reviews = reviews.filter(~is_holdout("review_id"))
    titles, games = prepare_match_inputs(snapshots, catalog)

    def fit_or_load_matcher() -> Classifier:
        if retrain:
            return Classifier.fit(
                _build_training_examples(reviews, games), "is_match", _REG_PARAM
            )
        return Classifier.load(warehouse.current(), MATCHER_MODEL)

    matcher, pairs = run_concurrently(
        spark, fit_or_load_matcher, lambda: candidate_names(titles, games)
    )
    best_matches = _select_best_games(
        matcher.scored(with_pair_features(pairs)), games, reviews
    ).filter("score >= 0.5")
    mapping = titles.join(best_matches, "game_title", "left").select(
        "game_title", "game_id", "score"
    )
    return warehouse.publish_table(MAPPING_TABLE, mapping)


def _select_best_games(
    scored: DataFrame, games: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return the highest-scoring game for each title.

    Text features cannot distinguish a remake from an original with the same name, so ties are
    broken by most confirmations for this title, then exact name match, then most confirmations
    overall.
    """
    confirmed = reviews.filter("is_match")
    pair_counts = confirmed.groupBy("game_title", "game_id").agg(
        count("*").alias("for_title")
    )
    game_counts = confirmed.groupBy("game_id").agg(count("*").alias("in_all"))
    games_with_counts = games.select("game_id", "game_name").join(
        game_counts, "game_id", "left"
    )
    candidates = skew_join(scored, games_with_counts, "game_name")
    is_exact = col("game_title") == col("game_name")
    order = [
        desc("score"),
        desc("for_title"),
        is_exact.desc(),
        desc("in_all"),
        "game_id",
    ]
    candidates_with_counts = candidates.join(
        pair_counts, ["game_title", "game_id"], "left"
    )
    return first_per_key(candidates_with_counts, ["game_title"], order)


def _build_training_examples(reviews: DataFrame, games: DataFrame) -> DataFrame:
    labeled_pairs = skew_join(reviews, games.select("game_id", "game_name"), "game_id")
    return materialize(
        with_pair_features(repartition_across_cores(labeled_pairs, "review_id")),
        "title-examples",
    )
