"""Toxicity classifier: logistic regression over lexicon match features."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    expr,
    greatest,
    lit,
    log1p,
    xxhash64,
)

from viewmart.llm.logistic import fit_logistic, logistic_score
from viewmart.llm.near_duplicates.grouping import group_near_duplicates
from viewmart.llm.toxicity.lexicon import Lexicon, learn_lexicon
from viewmart.sources.scratch import materialize

THRESHOLD = 0.5

# Prior weights, in ``_build_features`` order. With these, one exact match or two misspelled
# matches classify a short text as toxic.
PRIOR = (-4.0, 4.0, 3.0, 1.0)


def is_holdout(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set used for evaluation."""
    return crc32(doc_id.cast("string")) % 5 == 0


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    weights: tuple[float, ...] = PRIOR

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_examples: int = 200_000
    ) -> "ToxicityModel":
        """Train on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label (0 or 1).

        At most ``max_examples`` labels are sampled by id hash, which bounds the data broadcast and
        collected. The lexicon itself has no size limit. Null ids, null labels and ids with
        conflicting labels are ignored, and each group of exact or near duplicates counts once.
        With no examples, the lexicon is empty and no text is classified as toxic.
        """
        sampled_labels = (
            labels.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) <> 0 AS toxic")
            .dropna()
            .groupBy("doc_id")
            .agg(expr("bool_or(toxic) AS toxic"), expr("bool_and(toxic) AS always"))
            .filter("toxic = always")
            .orderBy(xxhash64("doc_id"))
            .limit(max_examples)
        )
        texts = documents.selectExpr(
            "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"
        )
        labelled = texts.join(broadcast(sampled_labels), "doc_id")
        deduplicated = labelled.groupBy("text", "toxic").agg(
            F.min("doc_id").alias("doc_id")
        )
        examples = _with_near_duplicate_groups(materialize(deduplicated, "examples"))
        lexicon = learn_lexicon(examples)

        with_evidence = examples.withColumn("found", lexicon.evidence(col("text")))
        table = with_evidence.select(
            "doc_id", "toxic", "members", *_build_features(col("found"))
        ).toArrow()
        _, toxic, group_sizes, *features = (
            np.asarray(column, float) for column in table.sort_by("doc_id")
        )
        weights = fit_logistic(
            np.stack(features, 1), toxic, 1 / group_sizes, np.array(PRIOR)
        )
        return cls(lexicon, tuple(weights.tolist()))

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. Null and empty texts match no terms."""
        return logistic_score(
            _build_features(self.lexicon.evidence(text)), self.weights
        )


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the rows whose ``text`` scores below the threshold, preserving all columns."""
    return documents.filter(model.score(documents["text"]) < THRESHOLD)


def _with_near_duplicate_groups(examples: DataFrame) -> DataFrame:
    """Add each text's near-duplicate group: ``component_id``, ``members`` and ``toxic_rate``.

    All members are kept, since the few words in which they differ may be the toxic terms.
    """
    components = (
        group_near_duplicates(examples).select("doc_id", "component_id").distinct()
    )
    components = broadcast(materialize(components, "example-groups"))
    members = examples.join(components, "doc_id")
    group_stats = members.groupBy("component_id").agg(
        expr("count(*) AS members"), expr("avg(int(toxic)) AS toxic_rate")
    )
    return members.join(
        broadcast(materialize(group_stats, "group-sizes")), "component_id"
    )


def _build_features(evidence: Column) -> list[Column]:
    """Return the intercept and log-scaled exact, misspelled and per-100-words match scores."""
    exact = evidence["exact"]
    misspelled = evidence["misspelled"]
    density = 100 * (exact + misspelled / 2) / greatest(evidence["words"], lit(10))
    return [lit(1.0), log1p(exact), log1p(misspelled), log1p(density)]
