"""A partner lookalike model that scores broadcasters as partnership prospects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from viewmart.operators.classifier import (
    Classifier,
    is_holdout,
    publish_model,
    with_features,
)
from viewmart.plans.reports.measures import get_measures
from viewmart.schemas import BROADCASTERS, STREAMS
from viewmart.sources.scratch import materialize
from viewmart.sources.tables import Source, read_tables, get_target_warehouse

PROSPECTS = "partner_prospects"

_REG_PARAM = 0.01
_LANGUAGE_HASH_BUCKETS = 1 << 10
_LOG_SCALED_COLUMNS = (
    "broadcaster_followers",
    "streams",
    "avg_views",
    "peak_views",
    "avg_bitrate",
)


def build_broadcaster_features(
    broadcasters: DataFrame, streams: DataFrame
) -> DataFrame:
    """Return each broadcaster's ``streams`` count and follower, activity and language ``features``.

    Heavy-tailed metrics are log-transformed, and each gets a missing-value indicator.
    """
    activity = streams.groupBy("broadcaster_id").agg(
        *get_measures("streams", "avg_views", "peak_views"),
        avg("playback_bitrate").alias("avg_bitrate"),
        F.expr("avg(int(delay_setting > 0)) AS delayed"),
    )
    numeric_features = {"delayed_share": "coalesce(delayed, 0)"}
    for column in _LOG_SCALED_COLUMNS:
        numeric_features[f"log_{column}"] = f"log1p(greatest({column}, 0))"
        numeric_features[f"no_{column}"] = f"double({column} IS NULL)"
    feature_inputs = broadcasters.join(activity, "broadcaster_id", "left").selectExpr(
        "broadcaster_id",
        "partner_status",
        "coalesce(streams, 0) AS streams",
        "array(coalesce(broadcaster_language, '')) AS languages",
        *(f"{expr} AS {name}" for name, expr in numeric_features.items()),
    )
    assembled = with_features(
        feature_inputs, list(numeric_features), "languages", _LANGUAGE_HASH_BUCKETS
    )
    return assembled.select("broadcaster_id", "partner_status", "streams", "features")


def partner_prospect_scores(
    spark: SparkSession, source: Source, target: str | None = None, retrain: bool = True
) -> DataFrame:
    """Train and save the model, record its holdout metrics and score every broadcaster.

    If ``retrain`` is false, score with the model saved at ``target`` and write nothing.
    """
    warehouse = get_target_warehouse(spark, target)
    examples = build_broadcaster_features(
        *read_tables(spark, source, BROADCASTERS, STREAMS)
    )
    examples = examples.withColumn("held_out", is_holdout("broadcaster_id"))
    if not retrain:
        return Classifier.load(warehouse.current(), PROSPECTS).scored(examples)

    examples = materialize(examples, "prospects")
    model = Classifier.fit(
        examples.filter("NOT held_out"), "partner_status", _REG_PARAM
    )
    scored = model.scored(examples)
    publish_model(warehouse, PROSPECTS, model, scored, "partner_status")
    return scored
