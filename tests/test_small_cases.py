import datetime as dt

from gmvkit.operators.versions import as_of
from gmvkit.plans import history as H
from gmvkit.plans import rankings as R
from gmvkit.plans import restatement as RS
from gmvkit.session import new_work_dir, unique_name
from gmvkit.sinks.fact_table import FactTable
from gmvkit.sources import schemas as S
from tests.fixtures import RESTATED_HISTORY, late_logs, ranking_logs

DAYS = [dt.date(2023, 1, d) for d in (20, 21, 22)]


def _table(spark):
    return FactTable(spark, unique_name("fct_case"), new_work_dir(spark, "case") + "/fct")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[3], str(r[1])))


def _new_versions(spark, mode):
    purchase, extra = late_logs(spark)
    table = _table(spark)
    out = []
    for day in DAYS:
        before = {tuple(r) for r in table.read().collect()} if table.exists() else set()
        RS.run_daily(table, purchase, extra, day, RS.stamp_after(day), mode)
        after = table.read().collect() if table.exists() else []
        added = sorted((r["subsidiary"] or "", r["gmv_total_day"]) for r in after
                       if r["calculation_timestamp"] == RS.stamp_after(day))
        out.append(added)
        assert len(after) >= len(before)
    return table, out


def test_slice_mode_replaces_totals(spark):
    table, added = _new_versions(spark, "slice")
    assert added == [[("", 30.0), ("internacional", 50.0), ("nacional", 100.0)],
                     [("", 5.0), ("nacional", 7.0)], []]
    flagged = sorted((r["subsidiary"] or "", r["gmv_total_day"]) for r in table.read().collect()
                     if r["is_latest"])
    # the null-subsidiary key keeps exactly one flagged row
    assert flagged == [("", 5.0), ("internacional", 50.0), ("nacional", 7.0)]


def test_restate_mode_adjusts_and_retracts(spark):
    table, added = _new_versions(spark, "restate")
    assert added == [[("", 30.0), ("internacional", 50.0), ("nacional", 100.0)],
                     [("", 5.0), ("nacional", 137.0)], [("internacional", 0.0)]]
    assert _rows(table.read()) == sorted(RESTATED_HISTORY, key=lambda r: (r[3], str(r[1])))


def test_rerun_same_day_and_stamp_changes_nothing(spark):
    purchase, extra = late_logs(spark)
    for mode in ("slice", "restate"):
        table = _table(spark)
        for day in DAYS:
            RS.run_daily(table, purchase, extra, day, RS.stamp_after(day), mode)
        before = _rows(table.read())
        assert RS.run_daily(table, purchase, extra, DAYS[-1], RS.stamp_after(DAYS[-1]), mode) == 0
        assert _rows(table.read()) == before


def test_empty_batch_creates_no_table(spark):
    purchase, extra = late_logs(spark)
    table = _table(spark)
    RS.run_daily(table, purchase, extra, dt.date(2023, 1, 25), RS.stamp_after("2023-01-25"), "slice")
    assert not table.exists()


def test_backfill_equals_daily_restating_runs(spark):
    purchase, extra = late_logs(spark)
    history = RS.history_backfill(purchase, extra, "2023-01-22")
    assert _rows(history) == sorted(RESTATED_HISTORY, key=lambda r: (r[3], str(r[1])))


def test_history_reads_on_restated_history(spark):
    fact = spark.createDataFrame(RESTATED_HISTORY, S.FACT_SCHEMA)
    current = sorted((r[1] or "", r[2]) for r in H.current_gmv(fact).collect())
    assert current == [("", 5.0), ("internacional", 0.0), ("nacional", 137.0)]
    assert as_of(fact, "2023-01-21 05:59:59.999").count() == 0
    at_six = sorted((r["subsidiary"] or "", r["gmv_total_day"])
                    for r in as_of(fact, "2023-01-21 06:00:00").collect())
    assert at_six == [("", 30.0), ("internacional", 50.0), ("nacional", 100.0)]
    later = sorted((r["subsidiary"] or "", r["gmv_total_day"])
                   for r in as_of(fact, "2023-01-22 23:59:59").collect())
    assert later == [("", 5.0), ("internacional", 50.0), ("nacional", 137.0)]
    audit = H.history_audit(fact).collect()
    assert all(r["is_valid"] and r["versions"] == 2 for r in audit)
    broken = fact.withColumn("is_latest", fact.is_latest | fact.subsidiary.isNull())
    invalid = [r for r in H.history_audit(broken).collect() if not r["is_valid"]]
    assert len(invalid) == 1 and invalid[0]["subsidiary"] is None


def test_rankings_tie_breaks_and_item_partition(spark):
    purchase, items = ranking_logs(spark)
    top = [tuple(r) for r in R.top_producers(purchase, 2021, 50).collect()]
    assert [(p, float(v)) for p, v in top] == [(1, 60.0), (2, 60.0)]
    assert [r[0] for r in R.top_producers(purchase, 2021, 1).collect()] == [1]
    best = [(r[0], r[1], float(r[2])) for r in R.top_products_per_producer(purchase, items).collect()]
    assert best == [(1, 101, 40.0), (1, 102, 20.0), (2, 201, 60.0), (3, 301, 70.0)]


def test_catch_up_in_one_job_equals_day_by_day(spark):
    purchase, extra = late_logs(spark)
    seed = spark.createDataFrame(RESTATED_HISTORY[:3], S.FACT_SCHEMA)
    one, daily = _table(spark), _table(spark)
    for t in (one, daily):
        t.create_from(seed)
    RS.catch_up(one, purchase, extra, "2023-01-24")
    RS.catch_up(daily, purchase, extra, "2023-01-24", per_day=True)
    assert _rows(one.read()) == _rows(daily.read())
    assert _rows(one.read()) == sorted(RESTATED_HISTORY, key=lambda r: (r[3], str(r[1])))
