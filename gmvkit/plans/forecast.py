"""Daily GMV forecast per subsidiary from the stored history of totals.

The current value of each daily total (its newest version) forms one
series per subsidiary; days without a stored key are zero-GMV days.  The
model is a seasonal level: the mean of the last ``level_days`` days times
a day-of-week factor estimated over the last ``season_weeks`` weeks
(shrunk toward 1 when few days had sales), with a 95% interval from the
residuals of that fit.  Everything
is DataFrame work: the per-subsidiary calendars come from ``sequence`` +
``explode`` (a calendar-sized count per subsidiary) rather than from a
cross join, and the factors are grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gmvkit.operators.versions import newest_versions
from gmvkit.sources.tables import read_fact

HORIZON_DAYS = 28
LEVEL_DAYS = 56
# Day-of-week factors are shrunk toward 1 with this many pseudo-days, so a
# sparse series (few days with sales) does not turn one spike into a
# weekly pattern.
FACTOR_PRIOR_DAYS = 4.0


def daily_series(fact: DataFrame) -> DataFrame:
    """Daily GMV of every subsidiary from its first date to the history's last, zero-filled."""
    current = (newest_versions(fact)
               .select("gmv_date", "subsidiary",
                       F.coalesce("gmv_total_day", F.lit(0.0)).alias("gmv")))
    last_day = current.agg(F.max("gmv_date")).first()[0]
    bounds = current.groupBy("subsidiary").agg(F.min("gmv_date").alias("first_day")) \
        .withColumn("last_day", F.lit(last_day).cast("date"))
    calendar = bounds.select(
        "subsidiary", "last_day",
        F.explode(F.sequence("first_day", "last_day"))
        .alias("gmv_date"))
    c, v = calendar.alias("c"), current.alias("v")
    joined = c.join(v, (F.col("c.gmv_date") == F.col("v.gmv_date"))
                    & F.col("c.subsidiary").eqNullSafe(F.col("v.subsidiary")), "left")
    return joined.select(F.col("c.subsidiary").alias("subsidiary"), "c.last_day",
                         F.col("c.gmv_date").alias("gmv_date"),
                         F.coalesce(F.col("v.gmv"), F.lit(0.0)).alias("gmv"))


def fit(series: DataFrame, level_days: int = LEVEL_DAYS) -> tuple[DataFrame, DataFrame]:
    """Level and residual spread per subsidiary, and day-of-week factors."""
    recent = F.col("gmv_date") > F.date_sub("last_day", level_days)
    levels = (series.groupBy("subsidiary", "last_day")
              .agg(F.avg(F.when(recent, F.col("gmv"))).alias("level"),
                   F.avg("gmv").alias("season_mean")))
    s, lv = series.alias("s"), levels.alias("l")
    with_level = s.join(lv, F.col("s.subsidiary").eqNullSafe(F.col("l.subsidiary"))).select(
        "s.subsidiary", "s.gmv_date", "s.gmv", "l.level", "l.season_mean")
    raw = F.when(F.col("season_mean") > 0, F.col("dow_mean") / F.col("season_mean")) \
        .otherwise(F.lit(1.0))
    evidence = F.col("sales_days")
    factors = (with_level.groupBy("subsidiary", F.dayofweek("gmv_date").alias("dow"))
               .agg(F.avg("gmv").alias("dow_mean"), F.first("season_mean").alias("season_mean"),
                    F.count_if(F.col("gmv") != 0).alias("sales_days"))
               .select("subsidiary", "dow",
                       ((raw * evidence + F.lit(FACTOR_PRIOR_DAYS))
                        / (evidence + F.lit(FACTOR_PRIOR_DAYS))).alias("factor")))
    w, f = with_level.alias("w"), factors.alias("f")
    residuals = (w.join(f, F.col("w.subsidiary").eqNullSafe(F.col("f.subsidiary"))
                        & (F.dayofweek("w.gmv_date") == F.col("f.dow")))
                 .groupBy(F.col("w.subsidiary").alias("subsidiary"))
                 .agg(F.stddev_samp(F.col("w.gmv") - F.col("w.level") * F.col("f.factor"))
                      .alias("spread")))
    l2, r = levels.alias("l"), residuals.alias("r")
    model = l2.join(r, F.col("l.subsidiary").eqNullSafe(F.col("r.subsidiary"))).select(
        "l.subsidiary", "l.last_day", "l.level", F.coalesce("r.spread", F.lit(0.0)).alias("spread"))
    return model, factors


def daily_gmv_forecast(fact: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast daily GMV per subsidiary for ``horizon`` days after the history's last date."""
    model, factors = fit(daily_series(fact))
    days = model.select("*", F.explode(F.sequence(F.date_add("last_day", 1),
                                                  F.date_add("last_day", horizon)))
                        .alias("forecast_date"))
    d, f = days.alias("d"), factors.alias("f")
    joined = d.join(f, F.col("d.subsidiary").eqNullSafe(F.col("f.subsidiary"))
                    & (F.dayofweek("d.forecast_date") == F.col("f.dow")), "left")
    point = F.greatest(F.col("d.level") * F.coalesce(F.col("f.factor"), F.lit(1.0)), F.lit(0.0))
    return joined.select(
        F.col("d.subsidiary").alias("subsidiary"), F.col("d.forecast_date").alias("forecast_date"),
        point.alias("gmv_forecast"),
        F.greatest(point - F.lit(1.96) * F.col("d.spread"), F.lit(0.0)).alias("lower_95"),
        (point + F.lit(1.96) * F.col("d.spread")).alias("upper_95"))


def daily_gmv_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_gmv_forecast(read_fact(spark, data_dir))
