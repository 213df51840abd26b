"""Refund risk: score approved purchases by their chance of a later reversal.

Training data comes from the purchase log itself.  Every purchase that
was ever approved is an example; its label is whether its latest status
is a reversal (refunded, charged back or cancelled).  Only purchases
approved at least ``outcome_days`` before the end of the log are
labelled, so recent approvals whose outcome is still open do not count
as negatives.  Features describe the purchase as it stood when first
approved: amount, release state, approval delay and time, subsidiary and
item value as known at that moment, and the producer's reversal rate.

Labelled approvals are split by time.  The oldest half gives the producers'
reversal rates (smoothed toward the overall rate) and volumes, the next 30%
train a logistic regression, and the newest 20% check it (area under the ROC
curve, logged).  So no training row's outcome is part of its own features; a
scored purchase from the oldest half is left out of its producer's rate.
Currently approved purchases are scored.  Where the training part does
not hold both outcomes, every score is the overall rate, and null
if no outcome is known at all.

Skew: versions of items and producer statistics are stored before they are
joined, so adaptive execution broadcasts them when they are small and splits
a hot item or producer otherwise.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gmvkit.functions.predicates import APPROVED, REVERSAL_STATUSES
from gmvkit.plans.staging import stage
from gmvkit.plans.timeline import version_periods
from gmvkit.sources import schemas as S
from gmvkit.sources.tables import read_extra_info, read_product_item, read_purchase

log = logging.getLogger("gmvkit")

OUTCOME_DAYS = 60
PRIOR_WEIGHT = 20.0

NUMERIC_FEATURES = ["log_amount", "amount_missing", "not_released", "approval_delay_hours",
                    "approval_hour", "item_mismatch", "producer_rate", "producer_log_volume"]


def purchase_outcomes(purchase: DataFrame) -> DataFrame:
    """Per ever-approved purchase key: the first approved version and the final status."""
    approved = F.col("purchase_status") == F.lit(APPROVED)
    ts = F.col(S.VERSION_ORDER)
    per_key = (purchase.groupBy(*S.PURCHASE_KEY)
               .agg(F.min(F.when(approved, ts)).alias("approved_at"),
                    F.min(ts).alias("created_at"),
                    F.max_by("purchase_status", ts).alias("final_status"),
                    F.min_by(F.struct("producer_id", "purchase_total_value", "release_date", *S.ITEM_KEY),
                             F.when(approved, ts)).alias("at_approval")))
    return (per_key.where(F.col("approved_at").isNotNull())
            .select(*S.PURCHASE_KEY, "at_approval.producer_id", "approved_at", "created_at", "final_status",
                    F.col("at_approval.purchase_total_value").alias("amount"),
                    F.col("at_approval.release_date").alias("release_date"),
                    F.col("at_approval.prod_item_id").alias("prod_item_id"),
                    F.col("at_approval.prod_item_partition").alias("prod_item_partition"),
                    F.coalesce(F.col("final_status").isin(REVERSAL_STATUSES), F.lit(False))
                    .cast("double").alias("label")))


def at_approval(outcomes: DataFrame, log: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Add ``value`` as ``log`` had it when the purchase was approved; null before its first version."""
    periods = stage(version_periods(log, keys, [value], "known"), f"risk-{value}")
    then = outcomes["approved_at"]
    in_force = (periods["known_from"] <= then) & (periods["known_to"].isNull() | (then < periods["known_to"]))
    return outcomes.join(periods, [*(outcomes[k] == periods[k] for k in keys), in_force], "left") \
        .select(outcomes["*"], periods[value])


def producer_statistics(history: DataFrame) -> DataFrame:
    """Reversals and approvals per producer."""
    return history.groupBy("producer_id").agg(F.sum("label").alias("reversals"), F.count(F.lit(1)).alias("approvals"))


def features(outcomes: DataFrame, extra_info: DataFrame, product_item: DataFrame,
             producer_stats: DataFrame, base_rate: float) -> DataFrame:
    with_sub = stage(at_approval(outcomes, extra_info, S.PURCHASE_KEY, "subsidiary"), "risk-placed")
    # purchases without an item link go around the join instead of to one task
    linked = F.col("prod_item_id").isNotNull() & F.col("prod_item_partition").isNotNull()
    with_item = at_approval(with_sub.where(linked), product_item, S.ITEM_KEY, "purchase_value") \
        .unionByName(with_sub.where(~linked), allowMissingColumns=True)
    with_producer = with_item.join(producer_stats, "producer_id", "left")
    amount = F.col("amount").cast("double")
    subsidiary = F.coalesce(F.lower(F.trim("subsidiary")), F.lit("missing"))
    # the producer's other purchases: a purchase counted in the statistics is taken out again
    counted = (F.col("period").eqNullSafe("history") & F.col("reversals").isNotNull()).cast("double")
    reversals = F.coalesce("reversals", F.lit(0.0)) - counted * F.col("label")
    approvals = F.coalesce("approvals", F.lit(0)) - counted
    return with_producer.select(
        *S.PURCHASE_KEY, "producer_id", "subsidiary", "amount", "approved_at", "final_status", "period", "label",
        F.log1p(F.greatest(F.coalesce(amount, F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
        amount.isNull().cast("double").alias("amount_missing"),
        F.col("release_date").isNull().cast("double").alias("not_released"),
        ((F.unix_micros("approved_at") - F.unix_micros("created_at")) / F.lit(3.6e9))
        .alias("approval_delay_hours"),
        F.hour("approved_at").cast("double").alias("approval_hour"),
        (~F.col("purchase_value").eqNullSafe(F.col("amount"))).cast("double").alias("item_mismatch"),
        ((reversals + F.lit(PRIOR_WEIGHT * base_rate)) / (approvals + F.lit(PRIOR_WEIGHT))).alias("producer_rate"),
        F.log1p(approvals).alias("producer_log_volume"),
        F.when(subsidiary.isin("nacional", "internacional", "missing"), subsidiary)
         .otherwise(F.lit("other")).alias("subsidiary_group"))


def _pipeline() -> Pipeline:
    indexer = StringIndexer(inputCol="subsidiary_group", outputCol="subsidiary_index",
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=["subsidiary_index"], outputCols=["subsidiary_vec"])
    assembler = VectorAssembler(inputCols=NUMERIC_FEATURES + ["subsidiary_vec"],
                                outputCol="features", handleInvalid="keep")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                               regParam=0.01, standardization=True)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def approval_examples(purchase: DataFrame, extra_info: DataFrame, product_item: DataFrame,
                      outcome_days: int = OUTCOME_DAYS) -> tuple[DataFrame, float | None]:
    """Stored features of every ever-approved purchase, and the reversal rate of the older labelled ones.

    ``period`` is history, train or held_out by time of approval, and null while the outcome is open.
    """
    outcomes = stage(purchase_outcomes(purchase), "risk-outcomes")
    end = purchase.agg(F.max(S.ARRIVAL_DAY)).first()[0]
    seconds = F.unix_seconds("approved_at")
    known = F.to_date("approved_at") <= F.date_sub(F.lit(end).cast("date"), outcome_days)
    cuts = outcomes.where(known).select(seconds.alias("s")).approxQuantile("s", [0.5, 0.8], 0.001) or [0, 0]
    timed = outcomes.withColumn("period", F.when(known & (seconds <= cuts[0]), "history")
                                .when(known & (seconds <= cuts[1]), "train").when(known, "held_out"))
    base_rate = timed.where(F.col("period").isin("history", "train")).agg(F.avg("label")).first()[0]
    stats = stage(producer_statistics(timed.where(F.col("period") == "history")), "risk-producers")
    return stage(features(timed, extra_info, product_item, stats, base_rate or 0.0), "risk-examples"), base_rate


def train_refund_model(examples: DataFrame) -> PipelineModel | None:
    """The model fitted to the training period; None where that does not hold both outcomes."""
    train = examples.where(F.col("period") == "train")
    if train.select("label").distinct().count() < 2:
        return None
    return _pipeline().fit(train)


def held_out_auc(fitted: PipelineModel, examples: DataFrame) -> float:
    """Area under the ROC curve on the newest labelled approvals; 0.5 is chance."""
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC") \
        .evaluate(fitted.transform(examples.where(F.col("period") == "held_out")))


def refund_risk_model(purchase: DataFrame, extra_info: DataFrame,
                      product_item: DataFrame) -> DataFrame:
    """Risk scores for purchases whose latest status is approved."""
    examples, base_rate = approval_examples(purchase, extra_info, product_item)
    approved = examples.where(F.col("final_status") == F.lit(APPROVED))
    fitted = train_refund_model(examples)
    if fitted is None:
        scored, score = approved, F.lit(base_rate).cast("double")
    else:
        log.info("Refund risk model: held-out AUC %.3f, base rate %.3f", held_out_auc(fitted, examples), base_rate)
        scored, score = fitted.transform(approved), F.element_at(vector_to_array(F.col("probability")), 2)
    return scored.select(*S.PURCHASE_KEY, "producer_id", "subsidiary",
                         F.col("amount").alias("purchase_total_value"), score.alias("risk_score"))


def refund_risk_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refund_risk_model(read_purchase(spark, data_dir), read_extra_info(spark, data_dir),
                             read_product_item(spark, data_dir))
