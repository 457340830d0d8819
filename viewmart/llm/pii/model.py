"""Train a span classifier from labeling function votes (weak supervision, no labelled spans).

One pass over the corpus counts the candidates by their votes and features. Both are discrete, so
the aggregate has under 50,000 rows regardless of corpus size, and it is the only training input.
Expectation-maximisation (Dawid and Skene, 1979) estimates each labeling function's accuracy and
assigns each row a probability. A logistic classifier is then fitted to these soft labels.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from viewmart.llm.logistic import fit_logistic, logistic_score, sigmoid
from viewmart.llm.pii.candidates import PII_TYPES, candidates
from viewmart.llm.pii.labelers import LABELING_FUNCTIONS

# Priors for the share of candidates that are PII and for each labeling function's recall and
# false positive rate. The pseudocount is the weight of each prior, in candidates.
_PRIOR_SHARE = 0.3
_PRIOR_RECALL = 0.5
_PRIOR_FALSE_ALARM = 0.05
_PRIOR_PSEUDOCOUNT = 20
# Assume that false positives are rare and that most candidates are not PII. Without these bounds,
# EM could mistake any two clusters of wording for the two classes.
_SHARE_BOUNDS = (0.01, 0.4)
_FALSE_ALARM_BOUNDS = (0.001, 0.1)
_MAX_EM_ITERATIONS = 1000


class LabelModel(NamedTuple):
    """Accuracy per labeling function, PII share per type, and PII probability per row."""

    labelers: np.ndarray
    shares: np.ndarray
    chances: np.ndarray


def fit_label_model(
    one_hot_types: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit the label model by expectation-maximisation over one-hot PII types and votes.

    Each labeling function has a fixed polarity, 1 or -1, and abstains with 0. Its recall and false
    positive rate are estimated per PII type.
    """
    weighted_types = one_hot_types.T * counts
    has_voted = votes != 0
    is_negative = (votes < 0).any(axis=0)
    coverage_mask = one_hot_types @ (weighted_types @ has_voted > 0)

    def smoothed_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + prior * _PRIOR_PSEUDOCOUNT) / (trials + _PRIOR_PSEUDOCOUNT)

    def voting_rate(weights: np.ndarray, prior: float) -> np.ndarray:
        return one_hot_types @ smoothed_rate(
            weighted_types @ (weights * has_voted), weighted_types @ weights, prior
        )

    probs = sigmoid(_log_odds(_PRIOR_SHARE) + 2 * votes.sum(axis=1))
    for _ in range(_MAX_EM_ITERATIONS):
        p_correct = np.abs(is_negative - probs[:, None])
        pii_shares = smoothed_rate(
            weighted_types @ probs, weighted_types.sum(axis=1), _PRIOR_SHARE
        )
        pii_shares = pii_shares.clip(*_SHARE_BOUNDS)
        fpr = voting_rate(1 - p_correct, _PRIOR_FALSE_ALARM).clip(*_FALSE_ALARM_BOUNDS)
        recall = np.maximum(voting_rate(p_correct, _PRIOR_RECALL), fpr)

        likelihood_ratios = np.where(has_voted, recall / fpr, (1 - recall) / (1 - fpr))
        evidence = (coverage_mask * np.log(likelihood_ratios)) @ np.where(
            is_negative, -1, 1
        )
        prev_probs = probs
        probs = sigmoid(one_hot_types @ _log_odds(pii_shares) + evidence)
        if np.allclose(prev_probs, probs, rtol=0, atol=1e-7):
            break
    prior_accuracy = _PRIOR_RECALL / (_PRIOR_RECALL + _PRIOR_FALSE_ALARM)
    accuracies = smoothed_rate(
        counts @ (p_correct * has_voted), counts @ has_voted, prior_accuracy
    )
    return LabelModel(accuracies, pii_shares, probs)


class SpanClassifier(NamedTuple):
    reliabilities: dict[str, float]
    weights: tuple[float, ...]

    @classmethod
    def fit(cls, documents: DataFrame) -> "SpanClassifier":
        """Fit on all candidates in the ``text`` column, or use the priors if there are none."""
        candidates_df = documents.select(
            explode(candidates(col("text"))).alias("candidate")
        )
        feature_counts = (
            candidates_df.groupBy(array(*_extract_features(col("candidate"))))
            .count()
            .collect()
        )
        n_features = len(PII_TYPES) + len(LABELING_FUNCTIONS) + len(_SHAPE_FEATURES)
        table = np.array(sorted([*row, count] for row, count in feature_counts), float)
        features, counts = np.hsplit(table.reshape(-1, n_features + 1), [n_features])
        one_hot_types, votes, _ = np.hsplit(
            features, [len(PII_TYPES), len(PII_TYPES) + len(LABELING_FUNCTIONS)]
        )

        accuracies, pii_shares, probs = fit_label_model(
            one_hot_types, votes, counts[:, 0]
        )
        priors = np.concatenate(
            [pii_shares, accuracies, np.full(len(_SHAPE_FEATURES), 0.5)]
        )
        weights = fit_logistic(features, probs, counts[:, 0], _log_odds(priors))
        names = [labeler.name for labeler in LABELING_FUNCTIONS]
        return cls(dict(zip(names, accuracies.tolist())), tuple(weights.tolist()))

    def chance(self, candidate: Column) -> Column:
        return logistic_score(_extract_features(candidate), self.weights)


# Features in addition to PII type and votes: whether a span is the value of a field, starts a
# sentence, or is long.
_SHAPE_FEATURES = (
    ("before", r"""[:=]["' ]*\z"""),
    ("before", r"(?:\A|[.!?\n]) *\z"),
    ("value", "^.{20}"),
)


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _extract_features(candidate: Column) -> list[Column]:
    return [
        *((candidate["kind"] == pii_type.name).cast("int") for pii_type in PII_TYPES),
        *(labeler.votes(candidate) for labeler in LABELING_FUNCTIONS),
        *(
            candidate[field].rlike(pattern).cast("int")
            for field, pattern in _SHAPE_FEATURES
        ),
    ]
