"""Approximate and sampled reports for fast exploratory reads.

* distinct producers per month with HyperLogLog++ sketches
  (``approx_count_distinct``), merged map-side like any partial aggregate
* per-subsidiary amount quantiles with Greenwald-Khanna summaries
  (``percentile_approx``), which return values that occur in the data
* heavy-hitter producers: per-producer sums are partial aggregates, so
  the exact sums cost no more than a sketch would; only producers above a
  revenue share are returned, with the share threshold computed as one
  scalar
* a GMV estimate from a Bernoulli sample of whole purchases (every
  version of a sampled key is kept), scaled by the inverse sampling
  fraction, with its standard error
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gmvkit.functions.predicates import in_half_open_range, is_approved
from gmvkit.operators.latest import latest_purchases
from gmvkit.plans.snapshot import eligible_purchases
from gmvkit.plans.staging import stage
from gmvkit.sources import schemas as S
from gmvkit.sources.tables import as_date, read_extra_info, read_purchase

# Relative standard deviation of the distinct-count sketch: 1%, so a 5%
# error is five standard deviations away.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_producers_by_month(purchase: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct selling producers per release month."""
    latest = latest_purchases(purchase.select(*S.PURCHASE_KEY, "producer_id", "purchase_status",
                                              "release_date", S.VERSION_ORDER))
    eligible = latest.where(is_approved() & F.col("release_date").isNotNull())
    return (eligible.groupBy(F.trunc("release_date", "month").alias("month"))
            .agg(F.approx_count_distinct("producer_id", rsd).cast("double")
                 .alias("producers_estimate")))


def approx_purchase_value_quantiles(purchase: DataFrame, extra_info: DataFrame,
                                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact purchase count and approximate p50, p90, p99 amounts per subsidiary."""
    quantiles = F.percentile_approx("purchase_total_value", [0.5, 0.9, 0.99], accuracy)
    return (eligible_purchases(purchase, extra_info)
            .groupBy("subsidiary")
            .agg(F.count(F.lit(1)).alias("purchases"), quantiles.alias("q"))
            .select("subsidiary", "purchases",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_top_producers(purchase: DataFrame, year: int = 2021, share: float = 0.01) -> DataFrame:
    """Producers holding at least ``share`` of the year's approved revenue."""
    latest = latest_purchases(purchase.select(*S.PURCHASE_KEY, "producer_id", "purchase_status",
                                              "release_date", "purchase_total_value",
                                              S.VERSION_ORDER))
    released = in_half_open_range("release_date", as_date(f"{year}-01-01"),
                                  as_date(f"{year + 1}-01-01"))
    per_producer = stage(latest.where(is_approved() & released)
                         .groupBy("producer_id")
                         .agg(F.sum("purchase_total_value").alias("revenue")), "producer-revenue")
    total = per_producer.agg(F.sum("revenue").alias("r")).first()["r"]
    if total is None:
        return per_producer.limit(0).select("producer_id",
                                            F.col("revenue").cast("double").alias("revenue_estimate"))
    threshold = F.lit(total) * F.lit(share)
    return (per_producer.where(F.col("producer_id").isNotNull() & (F.col("revenue") >= threshold))
            .select("producer_id", F.col("revenue").cast("double").alias("revenue_estimate")))


def sample_keys(df: DataFrame, fraction: float, seed: int = 17) -> Column:
    """A Bernoulli draw per purchase key, the same for every version of the key."""
    u = F.pmod(F.xxhash64(*S.PURCHASE_KEY, F.lit(seed)), F.lit(2 ** 31)) / F.lit(float(2 ** 31))
    return u < F.lit(fraction)


def sampled_gmv_estimate(purchase: DataFrame, extra_info: DataFrame, fraction: float = 0.1,
                         seed: int = 17) -> DataFrame:
    """Monthly GMV per subsidiary estimated from a sample of whole purchases.

    The estimate is the Horvitz-Thompson total ``sum / fraction``; its
    standard error is ``sqrt((1 - fraction) * sum(amount^2)) / fraction``.
    With ``fraction = 1`` the estimate is the exact GMV.
    """
    sampled_p = purchase.where(sample_keys(purchase, fraction, seed))
    sampled_x = extra_info.where(sample_keys(extra_info, fraction, seed))
    eligible = eligible_purchases(sampled_p, sampled_x)
    amount = F.col("purchase_total_value").cast("double")
    return (eligible.groupBy(F.trunc("release_date", "month").alias("month"), "subsidiary")
            .agg(F.count(F.lit(1)).alias("sampled_purchases"),
                 (F.sum(amount) / F.lit(fraction)).alias("gmv_estimate"),
                 (F.sqrt(F.lit(1.0 - fraction) * F.sum(amount * amount)) / F.lit(fraction))
                 .alias("std_error"))
            .withColumn("sample_fraction", F.lit(fraction)))


def exact_monthly_gmv(purchase: DataFrame, extra_info: DataFrame) -> DataFrame:
    """Exact monthly GMV per subsidiary, the quantity the sample estimates."""
    return (eligible_purchases(purchase, extra_info)
            .groupBy(F.trunc("release_date", "month").alias("month"), "subsidiary")
            .agg(F.sum("purchase_total_value").cast("double").alias("gmv")))


# Runners over a folder of tables.

def approx_distinct_producers_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_producers_by_month(read_purchase(spark, data_dir))


def approx_purchase_value_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_purchase_value_quantiles(read_purchase(spark, data_dir),
                                           read_extra_info(spark, data_dir))


def approx_top_producers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_producers(read_purchase(spark, data_dir))


def sampled_gmv_estimate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampled_gmv_estimate(read_purchase(spark, data_dir), read_extra_info(spark, data_dir))

