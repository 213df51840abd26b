import os

import pytest

from gmvkit.plans import history as H
from tests.oracle import assert_same

CASES = [
    (H.current_gmv_job, H.CURRENT_GMV_SQL),
    (H.current_gmv_period_job, H.CURRENT_GMV_PERIOD_SQL),
    (H.gmv_as_of_job, H.GMV_AS_OF_SQL),
    (H.history_audit_job, H.HISTORY_AUDIT_SQL),
    (H.history_compaction_job, H.HISTORY_COMPACTION_SQL),
    (H.gmv_version_changes_job, H.GMV_VERSION_CHANGES_SQL),
    (H.gmv_restatement_diff_job, H.GMV_RESTATEMENT_DIFF_SQL),
    (H.restatement_lag_job, H.RESTATEMENT_LAG_SQL),
    (H.monthly_gmv_by_subsidiary_job, H.MONTHLY_GMV_BY_SUBSIDIARY_SQL),
    (H.gmv_month_to_date_job, H.GMV_MONTH_TO_DATE_SQL),
    (H.gmv_rolling_7day_job, H.GMV_ROLLING_7DAY_SQL),
    (H.gmv_as_of_series_job, H.GMV_AS_OF_SERIES_SQL),
    (H.repair_latest_flags_job, H.REPAIR_LATEST_FLAGS_SQL),
    (H.fact_csv_export_job, H.FACT_CSV_EXPORT_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf_medium, job, sql):
    assert_same(job(spark, sf_medium), sf_medium, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_same(job(spark, odd), odd, sql)


def test_restatement_lag_worked_case(spark):
    import datetime as dt

    day = dt.date(2023, 1, 10)
    t = dt.datetime(2023, 1, 11, 6, 0, 0)
    # made-up history: nacional is recalculated unchanged, then changed on the 15th,
    # with one stored repeat; the null subsidiary is calculated once; internacional
    # goes from no amount to 0
    rows = [(day, "nacional", 100.0, t, False),
            (day, "nacional", 100.0, t + dt.timedelta(days=1), False),
            (day, "nacional", 120.0, t + dt.timedelta(days=4), True),
            (day, "nacional", 120.0, t + dt.timedelta(days=4), True),
            (day, None, 5.0, t, True),
            (day, "internacional", None, t, False),
            (day, "internacional", 0.0, t + dt.timedelta(days=2), True)]
    fact = spark.createDataFrame(rows, "gmv_date date, subsidiary string, gmv_total_day double, "
                                       "calculation_timestamp timestamp, is_latest boolean")
    got = {r["subsidiary"]: (r["versions"], r["changes"], r["open_days"], r["settled_after_days"])
           for r in H.restatement_lag(fact).collect()}
    assert got == {"nacional": (3, 1, 4, 5), None: (1, 0, 0, 1), "internacional": (2, 1, 2, 3)}
