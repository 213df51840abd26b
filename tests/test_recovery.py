"""Interrupted loads, text that CSV tends to change, emptied keys and run clocks, on invented rows."""

import datetime as dt
import tempfile
import time

import pytest

from gmvkit.functions.clock import calculation_clock
from gmvkit.plans.history import read_fact_csv, write_fact_csv
from gmvkit.plans.restatement import emptied_keys
from gmvkit.plans.snapshot import eligible_purchases, gmv_by_day_subsidiary, gmv_snapshot
from gmvkit.session import unique_name
from gmvkit.sinks.fact_table import FactTable
from gmvkit.sinks.state_table import StateTable
from gmvkit.sinks.swaps import SwappedPartitions
from gmvkit.sources import schemas as S
from tests.fixtures import _info, _row

STAMP = dt.datetime(2023, 2, 1, 6)


def _fact(spark, values):
    return spark.createDataFrame([(dt.date(2023, 1, d), name, total, STAMP + dt.timedelta(days=k), True)
                                  for d, name, total, k in values], S.FACT_SCHEMA)


def _fail_once(monkeypatch, action):
    """Run ``action`` with a swap that stops after its note was written."""
    def crash(self, staged):
        raise RuntimeError("lost")

    with monkeypatch.context() as patch:
        patch.setattr(SwappedPartitions, "_swap_from", crash)
        with pytest.raises(RuntimeError):
            action()


def _values(table):
    return {(r["gmv_date"].day, r["gmv_total_day"], r["is_latest"]) for r in table.read().collect()}


@pytest.mark.parametrize("same_user", [True, False])
def test_no_version_is_lost_by_an_interrupted_load(spark, monkeypatch, same_user):
    folder, name = tempfile.mkdtemp(prefix="gmvkit-swap-") + "/fact", unique_name("fct_swap")
    table = FactTable(spark, name, folder)
    table.create_from(_fact(spark, [(1, "nacional", 1.0, 0), (2, "nacional", 2.0, 0)]))
    _fail_once(monkeypatch, lambda: table.load_versions(_fact(spark, [(1, "nacional", 5.0, 1), (3, None, 3.0, 1)])))
    later = table if same_user else FactTable(spark, name, folder)
    later.load_versions(_fact(spark, [(1, "nacional", 6.0, 2)]))
    want = {(1, 1.0, False), (1, 5.0, False), (1, 6.0, True), (2, 2.0, True), (3, 3.0, True)}
    # every user of the table sees all versions, also one that was open during the failure
    assert _values(later) == _values(table) == _values(FactTable(spark, name, folder)) == want


def test_interrupted_first_load_is_finished(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="gmvkit-swap-") + "/fact"
    _fail_once(monkeypatch, lambda: FactTable(spark, unique_name("fct_swap"), folder).create_from(_fact(spark, [(1, "nacional", 1.0, 0)])))
    table = FactTable(spark, unique_name("fct_swap"), folder)
    table.load_versions(_fact(spark, [(1, "nacional", 2.0, 1)]))
    assert _values(table) == {(1, 1.0, False), (1, 2.0, True)}


@pytest.mark.parametrize("same_user", [True, False])
def test_no_state_is_lost_by_an_interrupted_merge(spark, monkeypatch, same_user):
    def rows(*values):
        return spark.createDataFrame([_row(*v) for v in values], S.PURCHASE_SCHEMA)

    folder = tempfile.mkdtemp(prefix="gmvkit-swap-") + "/state"
    table = StateTable(spark, folder, S.PURCHASE_SCHEMA, buckets=2)
    table.build(rows(*[(k, "INICIADA", None, "1", 1, 8) for k in range(8)]))
    _fail_once(monkeypatch, lambda: table.merge(rows((3, "APROVADA", 2, "1", 2, 8), (9, "INICIADA", None, "1", 2, 8))))
    later = table if same_user else StateTable(spark, folder, S.PURCHASE_SCHEMA, buckets=2)
    later.merge(rows((4, "APROVADA", 3, "1", 3, 8)))
    states = {r["purchase_id"]: r["purchase_status"] for r in later.read().collect()}
    assert states == {k: "APROVADA" if k in (3, 4) else "INICIADA" for k in (*range(8), 9)}


def test_declared_table_has_types_comments_partition_and_location(spark):
    folder, name = tempfile.mkdtemp(prefix="gmvkit-ddl-") + "/fact", unique_name("fct_ddl")
    FactTable(spark, name, folder).declare()
    columns = {c.name: c for c in spark.catalog.listColumns(name)}
    assert {n: c.dataType for n, c in columns.items()} == {
        "gmv_date": "date", "subsidiary": "string", "gmv_total_day": "double", "calculation_timestamp": "timestamp",
        "is_latest": "boolean"}
    assert all(c.description for c in columns.values())
    assert [n for n, c in columns.items() if c.isPartition] == ["gmv_date"]
    about = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    assert about["Location"].endswith(folder) and about["Type"] == "EXTERNAL"
    assert about["Comment"] == "Daily GMV per subsidiary, every calculation kept as a version"


def test_csv_keeps_spaces_empty_text_quotes_and_line_breaks(spark):
    names = [None, "", " nacional", "internacional ", "two\nlines", 'a "quoted", text', "back\\slash"]
    fact = _fact(spark, [(1, name, float(k), 0) for k, name in enumerate(names)])
    path = tempfile.mkdtemp(prefix="gmvkit-csv-") + "/fact"
    write_fact_csv(fact, path)
    assert sorted(map(str, read_fact_csv(spark, path).collect())) == sorted(map(str, fact.collect()))


def test_only_keys_without_purchases_are_emptied(spark):
    purchase = spark.createDataFrame([
        _row(1, "APROVADA", 20, "10", 20, 8), _row(2, "APROVADA", 20, "5", 20, 9), _row(2, "APROVADA", 20, "-10", 21, 9),
        _row(3, "APROVADA", 19, "7", 20, 8), _row(3, "REEMBOLSADA", 19, "7", 22, 8)], S.PURCHASE_SCHEMA)
    extra = spark.createDataFrame([_info(k, 0, "nacional", 20, 8, 0) for k in (1, 2, 3)], S.EXTRA_INFO_SCHEMA)
    current = gmv_snapshot(purchase.where("transaction_date < '2023-01-21'"), extra)
    rows = emptied_keys(current, gmv_by_day_subsidiary(eligible_purchases(purchase, extra)), "2023-01-23 06:00:00").collect()
    assert [(r["gmv_date"].day, r["gmv_total_day"], r["calculation_timestamp"].day, r["is_latest"]) for r in rows] == [
        (19, 0.0, 23, True)]


def test_calculation_clock_is_utc_in_any_driver_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/Sao_Paulo")
    time.tzset()
    try:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        assert abs(calculation_clock(spark) - now) < dt.timedelta(minutes=5)
    finally:
        monkeypatch.undo()
        time.tzset()
