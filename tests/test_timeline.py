import datetime as dt
import os

from gmvkit.plans import timeline as TL
from gmvkit.sources import schemas as S
from tests.fixtures import late_logs
from tests.oracle import assert_same


def test_matches_sql(spark, sf_medium):
    assert_same(TL.purchase_timeline_job(spark, sf_medium), sf_medium, TL.PURCHASE_TIMELINE_SQL)


def test_matches_sql_on_odd_rows(spark, data_root):
    odd = os.path.join(data_root, "odd")
    assert_same(TL.purchase_timeline_job(spark, odd), odd, TL.PURCHASE_TIMELINE_SQL)


def test_versions_are_dealt_once(spark):
    purchase, _ = late_logs(spark)
    periods = TL.version_periods(purchase.unionByName(purchase), S.PURCHASE_KEY, ["purchase_status"], "valid")
    assert periods._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(r["purchase_status"] for r in periods.where("purchase_id < 3").collect()) == [
        "APROVADA", "APROVADA", "INICIADA", "REEMBOLSADA"]


def test_subsidiaries_are_dealt_together_with_the_periods(spark):
    logs = [spark.createDataFrame([], schema) for schema in (S.PURCHASE_SCHEMA, S.EXTRA_INFO_SCHEMA, S.ITEM_SCHEMA)]
    plan = TL.purchase_timeline(*logs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(purchase_id") == 2


def test_null_keys_missing_items_and_repeats(spark):
    def at(hour):
        return dt.datetime(2023, 1, 1, hour)

    def sale(pid, partition, item, item_partition):
        return (pid, partition, 900, item, item_partition, "APROVADA", None, None, at(2), at(2).date())

    def place(pid, partition, subsidiary, hour):
        return (pid, partition, subsidiary, at(hour), at(hour).date())

    # Invented rows: a purchase without a partition, one whose link has a null part, one whose item is unknown, and repeats.
    sales = [sale(1, None, 10, 0), sale(2, 0, 10, None), sale(3, 0, 99, 0), sale(4, 0, 10, 0), sale(4, 0, 10, 0)]
    places = [place(1, None, "a", 1), place(3, 0, "b", 4), place(4, 0, "c", 1), place(4, 0, None, 5), place(4, 0, None, 5)]
    items = [(10, 0, 100, None, at(3), at(3).date()), (10, None, 200, None, at(1), at(1).date())]
    rows = TL.purchase_timeline(spark.createDataFrame(sales, S.PURCHASE_SCHEMA), spark.createDataFrame(places, S.EXTRA_INFO_SCHEMA),
                                spark.createDataFrame(items, S.ITEM_SCHEMA)).collect()
    found = {(r["purchase_id"], r["valid_from"].hour, r["valid_to"] and r["valid_to"].hour, r["subsidiary"], r["product_id"])
             for r in rows}
    assert len(rows) == len(found) and found == {
        (1, 2, 3, None, None), (1, 3, None, None, 100), (2, 2, None, None, None), (3, 2, 4, None, None), (3, 4, None, "b", None),
        (4, 2, 3, "c", None), (4, 3, 5, "c", 100), (4, 5, None, None, 100)}
