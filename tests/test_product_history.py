"""Product history: worked cases on invented rows, one more day at a time, and the whole logs against SQL."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from gmvkit.plans import product_history as PH
from gmvkit.plans.rankings import gmv_by_product_day_job
from gmvkit.session import new_work_dir, unique_name
from gmvkit.sources import schemas as S
from tests.oracle import assert_same, spark_rows


def _sale(pid, item, status, release, day, hour=8):
    t = dt.datetime(2023, 1, day, hour)
    return (pid, 0, 900, item, 0, status, release and dt.date(2023, 1, release), Decimal(1), t, t.date())


def _item(item, product, value, day, hour=8, made=None):
    t = dt.datetime(2023, 1, made or day, hour)
    return (item, 0, product, None if value is None else Decimal(value), t, dt.date(2023, 1, day))


SALES = [
    _sale(1, 10, "APROVADA", 2, 2), _sale(2, 10, "APROVADA", 2, 2), _sale(3, 10, "APROVADA", 3, 3),
    _sale(4, 11, "APROVADA", 2, 2),                               # its item arrives on the 4th
    _sale(5, 12, "APROVADA", 2, 2), _sale(5, 12, "APROVADA", 5, 5),  # moved to another date
    _sale(6, 13, "APROVADA", 2, 2), _sale(6, 13, "REEMBOLSADA", 2, 6),
    _sale(7, 14, "APROVADA", 2, 2), _sale(8, None, "APROVADA", 2, 2), _sale(9, 99, "APROVADA", 2, 2),
    _sale(10, 12, "APROVADA", None, 2), _sale(11, 15, "APROVADA", 2, 2)]
ITEMS = [
    _item(10, 100, "5", 2), _item(10, 100, "7", 4), _item(10, 100, "6", 5, made=3),  # a correction, then an older version
    _item(11, 100, "1", 4), _item(12, 200, "20", 2), _item(13, 300, "30", 1),
    _item(14, None, "4", 2), _item(14, 400, "4", 7), _item(15, 500, None, 2)]

WANT = {  # (business date, product): value after each arrival day that changed it
    (2, 100): {2: 10, 4: 15}, (3, 100): {3: 5, 4: 7}, (2, 200): {2: 20, 5: 0}, (5, 200): {5: 20},
    (2, 300): {2: 30, 6: 0}, (2, None): {2: 4, 7: 0}, (2, 400): {7: 4}}


def expected():
    return {(d, p, float(v), day + 1, day == max(steps)) for (d, p), steps in WANT.items() for day, v in steps.items()}


def found(rows):
    return {(r["gmv_date"].day, r["product_id"], r["gmv_total_day"], r["calculation_timestamp"].day, r["is_latest"])
            for r in rows.collect()}


def logs(spark):
    return spark.createDataFrame(SALES + SALES[:3], S.PURCHASE_SCHEMA), spark.createDataFrame(ITEMS + ITEMS[:2], S.ITEM_SCHEMA)


def test_late_items_corrections_moves_and_refunds(spark):
    assert found(PH.gmv_by_product_history(*logs(spark))) == expected()


def test_adding_day_after_day_gives_the_same_history(spark):
    purchase, item = logs(spark)
    table = PH.new_product_table(spark, unique_name("fct_product"), new_work_dir(spark, "product-days") + "/fct")
    added = [PH.add_day(table, purchase, item, dt.date(2023, 1, day)) for day in range(1, 8)]
    assert found(table.read()) == expected() and sum(added) == len(expected())
    assert PH.add_day(table, purchase, item, "2023-01-07") == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert_same(PH.gmv_by_product_history_job(spark, path), path, PH.GMV_BY_PRODUCT_HISTORY_SQL)


def test_last_versions_equal_the_current_totals(spark, sf_medium):
    history = PH.gmv_by_product_history_job(spark, sf_medium).where("is_latest AND gmv_total_day <> 0")
    current = gmv_by_product_day_job(spark, sf_medium).where("gmv <> 0").selectExpr("gmv_date", "product_id", "CAST(gmv AS DOUBLE)")
    assert spark_rows(history.select("gmv_date", "product_id", "gmv_total_day")) == spark_rows(current)


def test_empty_logs(spark):
    purchase, item = logs(spark)
    assert PH.gmv_by_product_history(purchase.limit(0), item).count() == 0


def test_first_history_is_computed_once(spark, sf_small, monkeypatch):
    plans = []

    def create(table, batch):
        plans.append(batch._jdf.queryExecution().optimizedPlan().toString())
        return create_from(table, batch)

    create_from = PH.FactTable.create_from
    monkeypatch.setattr(PH.FactTable, "create_from", create)
    PH.gmv_by_product_history_job(spark, sf_small)
    assert len(plans) == 1 and "Window" not in plans[0] and "Join" not in plans[0]


def test_one_more_day_follows_only_items_of_changed_purchases(spark, monkeypatch):
    followed = []

    def deltas(purchase, item):
        followed.append(({r[0] for r in purchase.select("purchase_id").collect()}, {r[0] for r in item.select("prod_item_id").collect()}))
        return product_deltas(purchase, item)

    product_deltas = PH.product_deltas
    monkeypatch.setattr(PH, "product_deltas", deltas)
    purchase, item = logs(spark)
    PH.day_versions(purchase, item, spark.createDataFrame([], S.fact_schema("product_id")), dt.date(2023, 1, 7)).collect()
    assert followed == [({7}, {14})]
