import os

import pytest
from pyspark.sql import functions as F

from gmvkit.plans import quality as Q
from gmvkit.plans import state as ST
from tests.fixtures import ranking_logs
from tests.oracle import assert_same

CASES = [
    (ST.purchase_current_state_job, ST.PURCHASE_CURRENT_STATE_SQL),
    (ST.product_item_current_state_job, ST.PRODUCT_ITEM_CURRENT_STATE_SQL),
    (ST.extra_info_current_state_job, ST.EXTRA_INFO_CURRENT_STATE_SQL),
    (ST.purchase_state_as_of_job, ST.PURCHASE_STATE_AS_OF_SQL),
    (ST.purchase_state_merge_job, ST.PURCHASE_STATE_MERGE_SQL),
    (ST.purchase_log_dedup_job, ST.PURCHASE_LOG_DEDUP_SQL),
    (ST.arrival_day_extract_job, ST.ARRIVAL_DAY_EXTRACT_SQL),
    (Q.purchase_log_quality_job, Q.PURCHASE_LOG_QUALITY_SQL),
    (Q.item_purchase_reconciliation_job, Q.ITEM_PURCHASE_RECONCILIATION_SQL),
    (Q.purchases_missing_item_job, Q.PURCHASES_MISSING_ITEM_SQL),
    (Q.purchases_without_subsidiary_job, Q.PURCHASES_WITHOUT_SUBSIDIARY_SQL),
    (Q.subsidiary_variants_job, Q.SUBSIDIARY_VARIANTS_SQL),
    (Q.subsidiary_switches_job, Q.SUBSIDIARY_SWITCHES_SQL),
    (Q.purchase_status_transitions_job, Q.PURCHASE_STATUS_TRANSITIONS_SQL),
    (Q.late_arrival_profile_job, Q.LATE_ARRIVAL_PROFILE_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf_medium, job, sql):
    assert_same(job(spark, sf_medium), sf_medium, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_same(job(spark, odd), odd, sql)


def test_dedup_spreads_a_hot_day_and_key_over_several_files(spark):
    import datetime as dt
    import glob
    import os

    from gmvkit.session import local_path, new_work_dir
    from gmvkit.sources import schemas as S

    hot, quiet = dt.date(2023, 1, 20), dt.date(2023, 1, 21)
    ts = dt.datetime(2023, 1, 20, 10, 0, 0)
    # made-up log: 40 versions of one purchase arrive on the hot day (each twice),
    # one purchase on the quiet day
    rows = [(1, 0, 7, 1, 0, "APROVADA", hot, None, ts + dt.timedelta(seconds=i), hot)
            for i in range(40)] * 2
    rows.append((99, 0, 7, 1, 0, "APROVADA", quiet, None, ts, quiet))
    log = spark.createDataFrame(rows, S.PURCHASE_SCHEMA)
    location = new_work_dir(spark, "dedup-test")
    deduped = ST.dedup_log(log, rows_per_file=10)
    deduped.write.partitionBy(S.ARRIVAL_DAY).parquet(location)
    assert spark.read.parquet(location).count() == 41

    def files(day):
        return glob.glob(os.path.join(local_path(location), f"transaction_date={day}", "*.parquet"))

    assert len(files(hot)) >= 4
    assert len(files(quiet)) == 1


def test_subsidiary_variants_worked_case(spark):
    import datetime as dt
    import decimal

    from gmvkit.sources import schemas as S

    day, ts = dt.date(2023, 1, 5), dt.datetime(2023, 1, 5, 12, 0, 0)
    # made-up spellings: 8000 nacional, 60 internacional, 30 NACIONAL, 9 " internacional",
    # a small subsidiary beside them (5 europa, 1 Europa) and one junk value, each on one approved purchase
    spellings = (["nacional"] * 8000 + ["internacional"] * 60 + ["NACIONAL"] * 30
                 + [" internacional"] * 9 + ["europa"] * 5 + ["Europa", "xx junk"])
    ten = decimal.Decimal("10.00")
    purchase = spark.createDataFrame(
        [(i, 0, 1, 1, 0, "APROVADA", day, ten, ts, day) for i in range(len(spellings))],
        S.PURCHASE_SCHEMA)
    extra = spark.createDataFrame([(i, 0, sub, ts, day) for i, sub in enumerate(spellings)],
                                  S.EXTRA_INFO_SCHEMA)
    got = {r["subsidiary"]: (r["canonical"], r["kind"], r["purchases"], r["gmv"])
           for r in Q.subsidiary_variants(purchase, extra).collect()}
    assert got == {"NACIONAL": ("nacional", "variant", 30, decimal.Decimal("300.00")),
                   " internacional": ("internacional", "variant", 9, decimal.Decimal("90.00")),
                   "Europa": ("europa", "variant", 1, decimal.Decimal("10.00")),
                   "xx junk": (None, "rare", 1, decimal.Decimal("10.00"))}


def test_only_ids_of_unmatched_links_are_looked_up(spark):
    purchase, item = ranking_logs(spark)
    items = item.where("prod_item_id <> 12").withColumn(
        "prod_item_partition", F.expr("IF(prod_item_id = 11, 5, IF(prod_item_id = 17, 1, prod_item_partition))"))
    missing = Q.purchases_missing_item(purchase, items)
    assert {r["purchase_id"]: r["reason"] for r in missing.collect()} == {11: "other_partition", 12: "no_item"}
    assert "LeftSemi" in missing._jdf.queryExecution().optimizedPlan().toString()
