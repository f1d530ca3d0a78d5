"""Predict the probability that a new sale will be verified, using only its sale form."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from ringback.config import LAST_QUARTER_START
from ringback.functions.dates import timestamp_ntz_literal
from ringback.functions.labels import choice, standard_country
from ringback.functions.phones import SUBSCRIBER_DIGITS, has_min_digits, phone_key
from ringback.functions.serials import serial_key
from ringback.functions.text import null_to_empty, unwrap_list
from ringback.operators.joins import lookup_join, skew_join
from ringback.sources.catalog import Sources
from ringback.sources.scratch import materialize, materialize_measured, scratch_path

log = logging.getLogger(__name__)

_CATEGORICAL_FEATURES = (
    "survey_region",
    "survey_channel",
    "product_name",
    "preferred_time_to_be_called",
)
_FEATURES = [
    *_CATEGORICAL_FEATURES,
    "country",
    "has_second_phone",
    "serials_on_phone",
    "phones_on_serial",
    "seller_log_odds",
]
_NUM_FOLDS = 10

# Smoothing: a seller's own rate and the global rate have equal weight at this many outcomes.
_PRIOR_WEIGHT = 10


@dataclass(frozen=True)
class OutcomeMetrics:
    """Evaluation metrics for scored sales with a known outcome."""

    labelled: int
    area_under_roc: float | None
    mean_probability: float | None
    verified_share: float | None


def score_sales(sales: DataFrame, since: datetime = LAST_QUARTER_START) -> DataFrame:
    """Train on labelled sales before ``since`` and predict a ``probability`` for later ones.

    The model is a logistic regression. Seller, phone and serial cardinality grows with the data,
    so they are joined in as aggregate features to keep the model size fixed.
    """
    forms, label_stats = materialize_measured(
        _prepare_form_features(sales, since), "sale-forms", rate=avg("label")
    )
    base_rate = 0.5 if label_stats["rate"] is None else label_stats["rate"]
    if label_stats["rate"] in (None, 0.0, 1.0):
        scored = forms.withColumn("probability", lit(base_rate))
    else:
        features = materialize(
            _with_seller_target_encoding(_with_reuse_features(forms), forms, base_rate),
            "features",
        )
        hasher = FeatureHasher(
            inputCols=_FEATURES, outputCol="features", numFeatures=1 << 12
        )
        examples = hasher.transform(features)
        scored = _fit(examples.filter(col("label").isNotNull())).transform(examples)
        scored = scored.withColumn("probability", vector_to_array("probability")[1])
    return scored.filter("is_new").select("sale_id", "probability", "is_verified")


def evaluate_scores(scores: DataFrame) -> OutcomeMetrics:
    """Compute ROC AUC and calibration metrics for scored sales with a known outcome."""
    labelled = scores.withColumn("label", col("is_verified").cast("double")).dropna()
    count, mean_prob, verified_rate = labelled.agg(
        F.count("*"), avg("probability"), avg("label")
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = None if verified_rate in (None, 0.0, 1.0) else evaluator.evaluate(labelled)
    return OutcomeMetrics(count, auc, mean_prob, verified_rate)


def verification_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score recent sales by verification probability, so low-scoring ones can be called first."""
    scores = materialize(
        score_sales(Sources.from_folder(spark, data_dir).sales()), "scores"
    )
    log.info("Verification scores: %s", evaluate_scores(scores))
    return scores


def _fit(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit, save and reload the model.

    Reloading drops the training summary, which holds the session and cannot be sent to executors.
    """
    estimator = LogisticRegression(
        regParam=1e-3, maxIter=30, tol=1e-4, standardization=False
    )
    path = scratch_path(train_df.sparkSession, "outcome-model")
    estimator.fit(train_df).save(path)
    return LogisticRegressionModel.load(path)


def _prepare_form_features(sales: DataFrame, since: datetime) -> DataFrame:
    """Clean the form fields. Only sales before ``since`` get a ``label``, to prevent leakage."""
    is_new = col("created_at") >= timestamp_ntz_literal(since)
    return sales.filter(col("created_at").isNotNull()).select(
        col("id").alias("sale_id"),
        "is_verified",
        is_new.alias("is_new"),
        when(~is_new, col("is_verified").cast("double")).alias("label"),
        when(is_new, _NUM_FOLDS)
        .otherwise(pmod(xxhash64("id"), _NUM_FOLDS))
        .alias("fold"),
        null_to_empty(col("activator_id")).alias("seller"),
        phone_key(col("main_contact")).alias("phone"),
        serial_key(col("sn_mod")).alias("serial"),
        has_min_digits(col("alternative_phone_label"), SUBSCRIBER_DIGITS).alias(
            "has_second_phone"
        ),
        standard_country(col("country")).alias("country"),
        *(choice(unwrap_list(col(name))).alias(name) for name in _CATEGORICAL_FEATURES),
    )


def _with_reuse_features(forms: DataFrame) -> DataFrame:
    """Add distinct counts of serials per phone and phones per serial, as categories capped at 4."""
    features = forms
    for key, other in (("phone", "serial"), ("serial", "phone")):
        reuse_bucket = least(count_distinct(other), lit(4)).cast("string")
        counts = forms.groupBy(key).agg(reuse_bucket.alias(f"{other}s_on_{key}"))
        features = lookup_join(features, counts, key, ["sale_id"], key_source=forms)
    return features


def _with_seller_target_encoding(
    features: DataFrame, forms: DataFrame, base_rate: float
) -> DataFrame:
    """Add the seller's smoothed log odds of verification.

    The encoding is computed out-of-fold. Otherwise a sale's label would leak into its own feature,
    and the model would overfit to it.
    """
    fold_counts = forms.groupBy("seller", "fold").agg(
        count_if(col("label") == 1).alias("passed"),
        count_if(col("label") == 0).alias("failed"),
    )
    passed, failed = (
        F.sum(name).over(Window.partitionBy("seller"))
        - col(name)
        + _PRIOR_WEIGHT * prior
        for name, prior in (("passed", base_rate), ("failed", 1 - base_rate))
    )
    encodings = fold_counts.select(
        "seller", "fold", F.log(passed / failed).alias("seller_log_odds")
    )
    return skew_join(
        features, encodings, ["seller", "fold"], "inner", ["sale_id"], key_source=forms
    )
