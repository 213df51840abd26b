"""Daily runs from one day's arrivals give the same history as runs that read the whole logs."""

import datetime as dt

import pytest

from gmvkit.plans.kept_totals import KeptTotals, restate_day
from gmvkit.plans.restatement import history_backfill, run_daily, _seeded_table
from gmvkit.session import new_work_dir, unique_name
from gmvkit.sinks.fact_table import FactTable
from gmvkit.sinks.swaps import SwappedPartitions
from gmvkit.sources.tables import arrival_slice, read_extra_info, read_purchase
from tests.fixtures import late_logs
from tests.oracle import spark_rows


def test_days_from_their_arrivals_equal_the_backfilled_history(spark, monkeypatch):
    purchase, extra = late_logs(spark)
    table = FactTable(spark, unique_name("fct_kept"), new_work_dir(spark, "kept") + "/fct")
    place = new_work_dir(spark, "kept-totals")

    def run(day):
        return restate_day(table, KeptTotals(spark, place, ids_per_range=2), purchase, extra, day,
                           dt.datetime(2023, 1, day.day + 1, 6))

    run(dt.date(2023, 1, 20))
    # stop between the totals and the purchase states, then repeat the day
    swap = SwappedPartitions.swap
    with monkeypatch.context() as patch:
        patch.setattr(SwappedPartitions, "swap", lambda self, rows: (_ for _ in ()).throw(RuntimeError("lost"))
                      if self.partition == "id_range" else swap(self, rows))
        with pytest.raises(RuntimeError):
            run(dt.date(2023, 1, 21))
    run(dt.date(2023, 1, 21))
    run(dt.date(2023, 1, 22))
    assert run(dt.date(2023, 1, 22)) == 0
    assert spark_rows(table.read()) == spark_rows(history_backfill(purchase, extra))
    with pytest.raises(ValueError):
        run(dt.date(2023, 1, 21))
    emptied = KeptTotals(spark, place)._read(KeptTotals(spark, place).totals).where("purchases = 0")
    assert [(r["subsidiary"], r["gmv_exact"]) for r in emptied.collect()] == [("internacional", 0)]


def test_kept_totals_built_from_the_logs_continue_them(spark, sf_small):
    purchase, extra = read_purchase(spark, sf_small), read_extra_info(spark, sf_small)
    day, stamp = dt.date(2023, 2, 10), "2024-06-01 06:00:00"
    whole, kept_run = _seeded_table(spark, sf_small, "whole"), _seeded_table(spark, sf_small, "kept-run")
    run_daily(whole, purchase, extra, day, stamp)
    kept = KeptTotals(spark, new_work_dir(spark, "kept-totals"))
    assert restate_day(kept_run, kept, purchase, extra, day, stamp) > 0
    assert spark_rows(kept_run.read()) == spark_rows(whole.read())


def test_only_touched_ranges_and_dates_are_read(spark, monkeypatch):
    purchase, extra = late_logs(spark)
    kept = KeptTotals(spark, new_work_dir(spark, "kept-totals"), ids_per_range=1)
    kept.build(purchase, extra, "2023-01-21")
    plans, swap = [], SwappedPartitions.swap
    monkeypatch.setattr(SwappedPartitions, "swap", lambda self, rows: (
        plans.append(rows._jdf.queryExecution().executedPlan().toString()), swap(self, rows)))
    dates, _ = kept.add_day(arrival_slice(purchase, "2023-01-22"), arrival_slice(extra, "2023-01-22"), "2023-01-22")
    assert [r["gmv_date"].day for r in dates.collect()] == [20]
    for text, column in zip(plans, ("gmv_date", "id_range")):
        assert f"PartitionFilters: [isnotnull({column}" in text and "dynamicpruning" in text
