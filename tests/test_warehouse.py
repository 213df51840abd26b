"""Named tables: control totals, partition reads, publishing again, and a second process that finds them."""

import os

import pytest

from gmvkit.plans import blocks, state
from gmvkit.session import new_work_dir, unique_name
from gmvkit.sinks.warehouse import Warehouse, control_totals, table_location
from gmvkit.sources import schemas as S
from gmvkit.sources.tables import arrival_slice, read_fact, read_purchase
from tests.fixtures import late_logs
from tests.oracle import assert_same, spark_rows
from tests.test_cli import _run


@pytest.mark.parametrize("folder", ["odd"])
@pytest.mark.parametrize("job, sql", [(blocks.warehouse_publish_job, blocks.WAREHOUSE_PUBLISH_SQL),
                                      (blocks.incremental_extract_job, blocks.INCREMENTAL_EXTRACT_SQL)])
def test_matches_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    assert_same(job(spark, path), path, sql)


def small_warehouse(spark, root):
    purchase, extra = late_logs(spark)
    items = spark.createDataFrame([], S.ITEM_SCHEMA)
    warehouse = Warehouse(spark, root).attach()
    warehouse.publish_logs(purchase, items, extra)
    return warehouse


def test_publishing_again_changes_nothing(spark, sf_small):
    root, fact = new_work_dir(spark, "named"), read_fact(spark, sf_small).where("gmv_date < '2021-01-01'")
    warehouse = small_warehouse(spark, root)
    warehouse.publish_fact(fact)
    before = spark_rows(control_totals(warehouse))
    again = small_warehouse(spark, root)
    again.publish_fact(fact)
    assert spark_rows(control_totals(again)) == before and spark_rows(again.fact.read()) == spark_rows(fact)


def test_an_arrival_day_is_read_from_one_partition(spark):
    log = small_warehouse(spark, new_work_dir(spark, "named")).logs[S.PURCHASE]
    rows = log.arrivals("2023-01-21")
    assert len(rows.inputFiles()) == 1 or "PartitionFilters: [isnotnull(transaction_date" in rows._jdf.queryExecution().toString()
    assert rows.count() == 2


def test_names_of_tables_that_own_their_files_are_refused(spark):
    name = unique_name("owned")
    spark.range(1).write.saveAsTable(name)
    with pytest.raises(ValueError):
        table_location(spark, name)
    spark.sql(f"DROP TABLE {name}")


def test_daily_job_in_another_process_finds_its_tables_by_name(spark):
    root = new_work_dir(spark, "named")
    small_warehouse(spark, root)
    for day in ("20", "21"):
        result = _run("daily-run", "--master", "local[2]", "--warehouse", root, "--day", f"2023-01-{day}",
                      "--stamp", f"2023-01-{int(day) + 1} 06:00:00")
        assert result.returncode == 0, result.stderr[-2000:]
    found = Warehouse(spark, root).attach().fact.read()
    assert {(r["subsidiary"], r["gmv_total_day"]) for r in found.where("is_latest").collect()} == {
        ("nacional", 137.0), ("internacional", 50.0), (None, 5.0)}


def test_one_arrival_day_of_all_logs_is_written(spark, sf_small):
    written = state.write_arrival_day(spark, sf_small, "2022-03-15", new_work_dir(spark, "day"))
    assert list(written) == [S.PURCHASE, S.PRODUCT_ITEM, S.PURCHASE_EXTRA_INFO]
    assert spark_rows(written[S.PURCHASE]) == spark_rows(arrival_slice(read_purchase(spark, sf_small), "2022-03-15"))
    assert all(rows.count() > 0 for rows in written.values())
