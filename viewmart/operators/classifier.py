"""Train, apply and evaluate a binary classifier on a ``features`` vector column."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from viewmart.session import run_concurrently
from viewmart.sources.warehouse import Draft, Release, Warehouse

HOLDOUT_MODULUS = 5

log = logging.getLogger(__name__)


def is_holdout(id_col: str) -> Column:
    """Flag holdout rows, which are excluded from training but still scored for evaluation."""
    return col(id_col) % HOLDOUT_MODULUS == 0


def with_features(
    df: DataFrame, numeric_cols: Sequence[str], tokens_col: str, num_hash_features: int
) -> DataFrame:
    """Add a ``features`` vector of non-null numeric columns followed by hashed tokens.

    Feature hashing needs no vocabulary, so a saved model can be applied to any future data.
    """
    hashing_tf = HashingTF(
        inputCol=tokens_col,
        outputCol="hashed",
        numFeatures=num_hash_features,
        binary=True,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "hashed"], outputCol="features"
    )
    return assembler.transform(hashing_tf.transform(df)).drop("hashed")


@dataclass(frozen=True)
class Classifier:
    """Logistic regression classifier. Without training data, it scores every row 0.5."""

    model: LogisticRegressionModel | None

    @classmethod
    def fit(
        cls, training_df: DataFrame, label_col: str, reg_param: float
    ) -> "Classifier":
        """Train on a boolean label column, ignoring rows with a null label."""
        labelled_df = training_df.selectExpr(
            "features", f"double({label_col}) AS label"
        )
        labelled_df = labelled_df.filter("label IS NOT NULL")
        if labelled_df.isEmpty():
            return cls(None)
        return cls(
            LogisticRegression(regParam=reg_param, maxIter=40, tol=1e-4).fit(
                labelled_df
            )
        )

    @classmethod
    def load(cls, release: Release, name: str) -> "Classifier":
        """Load the named model from a release."""
        model_dir = release.notes[f"{name}_model"]
        return cls(
            model_dir
            and LogisticRegressionModel.load(release.warehouse.folder.path(model_dir))
        )

    def save(self, draft: Draft, name: str) -> None:
        """Save the model to a new directory so that models of earlier releases are preserved."""
        model_dir = None
        if self.model is not None:
            model_dir = f"models/{name}/{uuid.uuid4().hex}"
            self.model.save(draft.warehouse.folder.path(model_dir))
        draft.notes[f"{name}_model"] = model_dir

    def scored(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``score``, the predicted probability of the positive class."""
        if self.model is None:
            return df.withColumn("score", lit(0.5)).drop("features")
        score = vector_to_array(col("probability"))[1].alias("score")
        return self.model.transform(df).select(*df.columns, score).drop("features")


def evaluate_holdout(scored_df: DataFrame, label_col: str) -> dict[str, float | None]:
    """Compute evaluation metrics on the labelled rows flagged ``held_out``."""
    holdout_df = scored_df.filter(f"held_out AND {label_col} IS NOT NULL")
    holdout_df = holdout_df.selectExpr("score", f"double({label_col}) AS label")
    metrics = holdout_df.selectExpr(
        "count(*) AS held_out_rows",
        "avg(label) AS positive_share",
        "avg(score) AS mean_score",
        "avg(int((score >= 0.5) = (label = 1))) AS accuracy",
    ).first()
    has_both_labels = 0 < (metrics["positive_share"] or 0) < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = evaluator.evaluate(holdout_df) if has_both_labels else None
    return metrics.asDict() | {"area_under_roc": auc}


def publish_model(
    warehouse: Warehouse,
    name: str,
    classifier: Classifier,
    scored_df: DataFrame,
    label_col: str,
) -> Release:
    """Publish a model, logging its holdout metrics and storing them in note ``<name>_quality``."""
    draft = warehouse.draft()
    metrics, _ = run_concurrently(
        warehouse.spark,
        lambda: evaluate_holdout(scored_df, label_col),
        lambda: classifier.save(draft, name),
    )
    draft.notes[f"{name}_quality"] = metrics
    log.info("%s on held-out rows: %s", name, metrics)
    return draft.publish()
