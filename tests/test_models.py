import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from gmvkit.operators.versions import newest_versions
from gmvkit.plans import forecast as FC
from gmvkit.plans import risk as RK
from gmvkit.sources import schemas as S
from gmvkit.sources.tables import read_extra_info, read_fact, read_product_item, read_purchase


def test_forecast_shape_and_held_out_error(spark, sf_large):
    fact = read_fact(spark, sf_large)
    out = FC.daily_gmv_forecast(fact)
    rows = out.collect()
    assert rows and all(r["gmv_forecast"] >= 0 and r["lower_95"] <= r["gmv_forecast"] <= r["upper_95"]
                        for r in rows)
    per_sub = {}
    for r in rows:
        per_sub.setdefault(r["subsidiary"], []).append(r["forecast_date"])
    assert all(len(v) == FC.HORIZON_DAYS for v in per_sub.values())
    # Held out: forecast the last four weeks of the main subsidiary from earlier data.
    current = newest_versions(fact)
    last = current.agg(F.max("gmv_date")).first()[0]
    cutoff = last - dt.timedelta(days=FC.HORIZON_DAYS)
    trained = FC.daily_gmv_forecast(fact.where(F.col("gmv_date") <= F.lit(cutoff)))
    predicted = {r["forecast_date"]: r["gmv_forecast"]
                 for r in trained.where(F.col("subsidiary") == "nacional").collect()}
    actual = {r["gmv_date"]: r["gmv_total_day"] or 0.0
              for r in current.where((F.col("subsidiary") == "nacional")
                                     & (F.col("gmv_date") > F.lit(cutoff))).collect()}
    days = [cutoff + dt.timedelta(days=i) for i in range(1, FC.HORIZON_DAYS + 1)]
    # Days without a stored total are zero-GMV days, so the series is sparse;
    # the squared error of the forecast must beat that of always predicting 0.
    squared_error = sum((predicted.get(d, 0.0) - actual.get(d, 0.0)) ** 2 for d in days)
    zero_error = sum(actual.get(d, 0.0) ** 2 for d in days)
    assert zero_error > 0 and squared_error < zero_error


def test_refund_model_is_calibrated_on_held_out_approvals(spark, sf_medium):
    examples, base_rate = RK.approval_examples(
        read_purchase(spark, sf_medium), read_extra_info(spark, sf_medium), read_product_item(spark, sf_medium))
    fitted = RK.train_refund_model(examples)
    assert 0.0 < base_rate < 0.5
    scored = fitted.transform(examples.where("period = 'held_out'")).select(
        F.element_at(RK.vector_to_array(F.col("probability")), 2).alias("p"), "label")
    mean_p, mean_label = scored.agg(F.avg("p"), F.avg("label")).first()
    assert abs(mean_p - mean_label) < 0.05


# The logs below are made up for the tests.

def _approval(pid, producer, day, reversed_later, item=None):
    """One purchase approved at noon of a day after 2022-01-01, perhaps refunded three days later."""
    approved = dt.datetime(2022, 1, 1, 12) + dt.timedelta(days=day, seconds=pid)
    rows = [("APROVADA", approved)] + [("REEMBOLSADA", approved + dt.timedelta(days=3))] * reversed_later
    return [(pid, 0, producer, item, item and 0, status, approved.date(), Decimal(10), t, t.date())
            for status, t in rows]


def _logs(spark, purchases, infos=(), items=()):
    return (spark.createDataFrame([r for p in purchases for r in p], S.PURCHASE_SCHEMA),
            spark.createDataFrame(list(infos), S.EXTRA_INFO_SCHEMA), spark.createDataFrame(list(items), S.ITEM_SCHEMA))


def test_refund_model_tells_risky_producers_from_safe_ones(spark):
    chosen = random.Random(3)
    purchases = [_approval(i, i % 10, i % 300, chosen.random() < (0.6 if i % 10 < 3 else 0.05)) for i in range(3000)]
    purchases.append(_approval(9999, 5, 500, False))  # the log goes on, so all outcomes above are known
    logs = _logs(spark, purchases)
    examples, _ = RK.approval_examples(*logs)
    assert RK.held_out_auc(RK.train_refund_model(examples), examples) > 0.75
    scores = RK.refund_risk_model(*logs).groupBy((F.col("producer_id") < 3).alias("risky")).agg(F.avg("risk_score")).collect()
    scores = dict(map(tuple, scores))
    assert scores[True] > 0.4 and scores[False] < 0.15


def test_refund_features_know_only_what_was_known_at_approval(spark):
    moment = dt.datetime(2022, 1, 1, 12)
    before, after = moment - dt.timedelta(days=1), moment + dt.timedelta(days=1)
    infos = [(1, 0, "nacional", before, before.date()), (1, 0, "internacional", after, after.date()),
             (2, 0, "nacional", after, after.date())]
    items = [(7, 0, 70, Decimal(10), before, before.date()), (7, 0, 70, Decimal(99), after, after.date())]
    purchases = [_approval(1, 5, 0, True, item=7), _approval(2, 5, 0, False), _approval(3, None, 400, False)]
    examples, rate = RK.approval_examples(*_logs(spark, purchases, infos, items))
    rows = {r["purchase_id"]: r for r in examples.collect()}
    assert [rows[i]["subsidiary"] for i in (1, 2, 3)] == ["nacional", None, None]
    assert rows[1]["item_mismatch"] == 0.0 and rows[2]["item_mismatch"] == 1.0
    assert rows[3]["period"] is None
    # a producer's rate never holds the purchase's own outcome
    assert rows[1]["period"] == "history" and rows[1]["producer_log_volume"] == 0.0
    assert abs(rows[1]["producer_rate"] - rate) < 1e-12


def test_refund_scores_without_known_outcomes(spark):
    open_yet = _logs(spark, [_approval(1, 5, 0, False), _approval(2, 5, 1, True)])
    assert [(r["purchase_id"], r["risk_score"]) for r in RK.refund_risk_model(*open_yet).collect()] == [(1, None)]
    assert RK.refund_risk_model(*_logs(spark, [])).count() == 0
