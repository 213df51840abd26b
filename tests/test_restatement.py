import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gmvkit.plans import restatement as RS
from gmvkit.plans import snapshot
from gmvkit.sources.tables import read_extra_info, read_fact, read_purchase
from tests.oracle import assert_same, spark_rows

CASES = [
    (RS.late_data_restatement_job, RS.LATE_DATA_RESTATEMENT_SQL),
    (RS.daily_gmv_run_job, RS.DAILY_GMV_RUN_SQL),
    (RS.daily_gmv_restate_run_job, RS.DAILY_GMV_RESTATE_RUN_SQL),
    (RS.history_backfill_job, RS.HISTORY_BACKFILL_SQL),
    (RS.slice_history_replay_job, RS.SLICE_HISTORY_REPLAY_SQL),
    (RS.full_refresh_load_job, RS.FULL_REFRESH_LOAD_SQL),
    (RS.initial_load_job, RS.INITIAL_LOAD_SQL),
    (RS.fact_reconciliation_job, RS.FACT_RECONCILIATION_SQL),
    (RS.slice_restate_comparison_job, RS.SLICE_RESTATE_COMPARISON_SQL),
    (RS.catch_up_runs_job, RS.CATCH_UP_RUNS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=IDS[:4])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_same(job(spark, odd), odd, sql)


def test_backfill_newest_nonzero_equals_snapshot(spark, sf_medium):
    purchase, extra = read_purchase(spark, sf_medium), read_extra_info(spark, sf_medium)
    history = RS.history_backfill(purchase, extra, "2023-12-31")
    newest = [r[:3] for r in spark_rows(history.where("is_latest AND gmv_total_day <> 0"))]
    snap = snapshot.gmv_snapshot(purchase.where(F.col("transaction_date") <= "2023-12-31"), extra
                                 .where(F.col("transaction_date") <= "2023-12-31"))
    expected = [r[:3] for r in spark_rows(snap.where("coalesce(gmv_total_day, 0) <> 0"))]
    assert newest == expected


def test_catch_up_resumes_after_a_stop(spark, sf_small):
    purchase, extra = read_purchase(spark, sf_small), read_extra_info(spark, sf_small)
    first = RS.resume_day(read_fact(spark, sf_small))
    mid, end = first + dt.timedelta(days=3), first + dt.timedelta(days=8)
    straight = RS._seeded_table(spark, sf_small, "catch-up-straight")
    RS.catch_up(straight, purchase, extra, end)
    stopped = RS._seeded_table(spark, sf_small, "catch-up-stopped")
    RS.catch_up(stopped, purchase, extra, mid)
    RS.catch_up(stopped, purchase, extra, end)
    assert spark_rows(straight.read()) == spark_rows(stopped.read())
