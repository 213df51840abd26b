import datetime as dt

from pyspark.sql import functions as F

from gmvkit.session import new_work_dir, ship_package
from gmvkit.sources import schemas as S
from gmvkit.streaming import jobs as J
from gmvkit.streaming.arrival_volume import new_result_table, read_result, start_arrival_volume
from gmvkit.streaming.gmv_totals import TotalsTable, log_stream, start_gmv_totals
from gmvkit.streaming.landing import publish
from gmvkit.streaming.partitions import state_partitions
from gmvkit.streaming.purchase_state import new_state_table, start_purchase_state
from tests.fixtures import late_logs
from tests.oracle import assert_same


def _by_day(df, day):
    return df.where(F.col("transaction_date") == F.lit(dt.date(2023, 1, day)))


def test_totals_survive_restart_and_move_between_subsidiaries(spark):
    ship_package(spark)
    purchase, extra = late_logs(spark)
    work = new_work_dir(spark, "stream-test")
    totals = TotalsTable(spark, f"{work}/totals")
    checkpoint = f"{work}/checkpoint"
    for day in (20, 21, 22):
        publish(spark, _by_day(purchase, day), f"{work}/p", f"{work}/sp", f"d{day}")
        publish(spark, _by_day(extra, day), f"{work}/x", f"{work}/sx", f"d{day}")
        # a fresh query on the same checkpoint: a restart after each day
        query = start_gmv_totals(log_stream(spark, f"{work}/p", S.PURCHASE_SCHEMA),
                                 log_stream(spark, f"{work}/x", S.EXTRA_INFO_SCHEMA),
                                 totals, checkpoint)
        query.awaitTermination()
        got = sorted((r["subsidiary"] or "", r["gmv_total_day"]) for r in totals.read().collect())
        expected = {20: [("", 30.0), ("internacional", 50.0), ("nacional", 100.0)],
                    21: [("", 5.0), ("internacional", 50.0), ("nacional", 137.0)],
                    22: [("", 5.0), ("nacional", 137.0)]}[day]
        assert got == expected


def test_totals_fold_is_idempotent_per_batch(spark):
    work = new_work_dir(spark, "totals-test")
    totals = TotalsTable(spark, f"{work}/totals")
    delta = spark.createDataFrame([(dt.date(2023, 1, 20), "nacional", 1000, 1, 1)],
                                  "gmv_date date, subsidiary string, cents long, purchases long, priced long")
    totals.apply(delta, 0)
    totals.apply(delta, 0)
    totals.apply(delta, 1)
    assert [tuple(r) for r in totals.read().collect()] == [(dt.date(2023, 1, 20), "nacional", 20.0)]


def test_purchase_state_ignores_older_late_rows(spark):
    purchase, _ = late_logs(spark)
    work = new_work_dir(spark, "state-test")
    state = new_state_table(spark, f"{work}/state", buckets=4)
    publish(spark, purchase.where("transaction_datetime >= '2023-01-20 12:00:00'"),
            f"{work}/p", f"{work}/s", "newer")
    # the older version of purchase 1 arrives last
    publish(spark, purchase.where("transaction_datetime < '2023-01-20 12:00:00'"),
            f"{work}/p", f"{work}/s", "older")
    for _ in range(2):
        start_purchase_state(log_stream(spark, f"{work}/p", S.PURCHASE_SCHEMA), state,
                             f"{work}/checkpoint").awaitTermination()
    rows = {(r["purchase_id"], r["purchase_partition"]): r["purchase_status"]
            for r in state.read().collect()}
    assert rows == {(1, 0): "APROVADA", (2, 0): "REEMBOLSADA", (3, 0): "APROVADA",
                    (4, 0): "APROVADA", (5, 0): "APROVADA", (6, 0): "APROVADA"}


def test_hourly_windows_count_every_row(spark):
    purchase, _ = late_logs(spark)
    work = new_work_dir(spark, "hourly-test")
    table = new_result_table(spark, f"{work}/result", buckets=2)
    publish(spark, purchase, f"{work}/p", f"{work}/s", "all")
    publish(spark, purchase.limit(2), f"{work}/p", f"{work}/s", "replayed")
    start_arrival_volume(log_stream(spark, f"{work}/p", S.PURCHASE_SCHEMA), table,
                         f"{work}/checkpoint").awaitTermination()
    rows = {r["window_start"].hour: (r["versions"], r["approved_versions"])
            for r in read_result(table).where("window_start < '2023-01-21'").collect()}
    # the two replayed rows (08:00 and 12:00) count again
    assert rows[8] == (2, 0) and rows[12] == (2, 2) and rows[13] == (1, 1)


def test_streaming_jobs_match_batch_sql(spark, sf_small):
    assert_same(J.streaming_purchase_state_job(spark, sf_small), sf_small,
                J.STREAMING_PURCHASE_STATE_SQL)
    assert_same(J.streaming_gmv_totals_job(spark, sf_small), sf_small, J.STREAMING_GMV_TOTALS_SQL)
    assert_same(J.arrival_volume_by_hour_job(spark, sf_small), sf_small,
                J.ARRIVAL_VOLUME_BY_HOUR_SQL)


def test_state_partitions_follow_the_state_size(spark):
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    floor = min(configured, spark.sparkContext.defaultParallelism)
    assert state_partitions(spark, 0) == floor
    assert state_partitions(spark, 10) == floor
    assert state_partitions(spark, 10 ** 12) == configured


def test_stateful_query_keeps_its_partitions_and_restores_the_session(spark):
    import json
    import os

    from gmvkit.session import local_path

    purchase, _ = late_logs(spark)
    work = new_work_dir(spark, "partitions-test")
    table = new_result_table(spark, f"{work}/result", buckets=2)
    publish(spark, purchase, f"{work}/p", f"{work}/s", "all")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    start_arrival_volume(log_stream(spark, f"{work}/p", S.PURCHASE_SCHEMA), table,
                         f"{work}/checkpoint", partitions=3).awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    with open(os.path.join(local_path(f"{work}/checkpoint"), "offsets", "0")) as handle:
        metadata = json.loads(handle.read().splitlines()[1])
    assert metadata["conf"]["spark.sql.shuffle.partitions"] == "3"
    assert read_result(table).count() == purchase.select(
        F.date_trunc("hour", "transaction_datetime")).distinct().count()


def test_large_periods_land_as_several_files_and_stream_in_order(spark):
    import os

    from gmvkit.operators.latest import latest_records
    from gmvkit.session import local_path
    from gmvkit.streaming.landing import arrival_profile, land_in_order

    purchase, _ = late_logs(spark)
    work = new_work_dir(spark, "landing-test")
    profile = arrival_profile(purchase, "month")
    land_in_order(spark, purchase, f"{work}/p", f"{work}/s", [d for d, _ in profile], "month",
                  rows=[n for _, n in profile], rows_per_file=2)
    landed = sorted(os.listdir(local_path(f"{work}/p")))
    assert len(landed) > len(profile)
    state = new_state_table(spark, f"{work}/state", buckets=2)
    start_purchase_state(log_stream(spark, f"{work}/p", S.PURCHASE_SCHEMA), state,
                         f"{work}/checkpoint").awaitTermination()
    streamed = sorted(tuple(r) for r in state.read().collect())
    expected = sorted(tuple(r) for r in latest_records(purchase, S.PURCHASE_KEY).collect())
    assert streamed == expected


def test_gmv_deltas_come_from_one_comparison_of_all_purchases(spark):
    from gmvkit.streaming.gmv_totals import contribution_deltas, extra_info_events, purchase_events

    purchase, extra = late_logs(spark)
    known = purchase_events(_by_day(purchase, 20)).unionByName(extra_info_events(_by_day(extra, 20)))
    arrivals = purchase_events(_by_day(purchase, 22)).unionByName(extra_info_events(_by_day(extra, 21)))
    deltas = contribution_deltas(known, arrivals)
    day = dt.date(2023, 1, 20)
    # purchase 2 is refunded and purchase 3 gets a subsidiary
    assert sorted((tuple(r) for r in deltas.collect()), key=str) == sorted(
        [(day, "internacional", -5000, -1, -1), (day, None, -3000, -1, -1), (day, "nacional", 3000, 1, 1)], key=str)
    plan = deltas._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan


def test_small_batches_do_not_each_rewrite_the_state(spark):
    work = new_work_dir(spark, "adds-test")
    purchase, _ = late_logs(spark)
    one = purchase.where("purchase_id = 1 AND purchase_status = 'APROVADA'")
    state = new_state_table(spark, f"{work}/state", buckets=2)
    for k in range(6):
        publish(spark, one.withColumn("purchase_id", F.lit(k // 2).cast("long"))
                .withColumn("producer_id", F.lit(k).cast("long"))
                .withColumn("transaction_datetime", F.expr(f"transaction_datetime + INTERVAL {k} HOURS")),
                f"{work}/p", f"{work}/s", f"b{k}")
    start_purchase_state(log_stream(spark, f"{work}/p", S.PURCHASE_SCHEMA), state,
                         f"{work}/checkpoint").awaitTermination()
    newest = {(0, 1), (1, 3), (2, 5)}
    assert {(r["purchase_id"], r["producer_id"]) for r in state.read().collect()} == newest
    swaps = spark.read.parquet(f"{work}/state/_swaps").select("number").distinct().count()
    assert swaps < 6
    # a merge takes in what was added before it
    state.merge(one.withColumn("purchase_id", F.lit(9).cast("long")))
    assert {(r["purchase_id"], r["producer_id"]) for r in state.read().collect()} == newest | {(9, 900)}


def test_a_small_addition_reads_no_stored_rows(spark, monkeypatch):
    purchase, _ = late_logs(spark)
    one = purchase.where("purchase_id = 1 AND purchase_status = 'APROVADA'")
    state = new_state_table(spark, f"{new_work_dir(spark, 'small-add-test')}/state", buckets=2)
    state.add(one.drop("purchase_id").crossJoin(spark.range(5000).withColumnRenamed("id", "purchase_id")))
    with monkeypatch.context() as patched:
        patched.setattr(state, "_stored", None)
        patched.setattr(state, "_added", None)
        state.add(one.withColumn("purchase_id", F.lit(-1).cast("long")))
    assert state.read().count() == 5001


def test_no_task_reads_the_whole_log_to_land_a_small_period(spark):
    import os

    from gmvkit.session import local_path
    from gmvkit.streaming.landing import arrival_profile, land_in_order
    from tests.fixtures import _row

    # two rows arrive in January, at both ends of a log of four parts
    rows = [_row(k, "APROVADA", 20, "1", 20, 8) for k in range(8)]
    later = dt.timedelta(days=31)
    rows = [r if k in (0, 7) else (*r[:8], r[8] + later, r[9] + later) for k, r in enumerate(rows)]
    log = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), S.PURCHASE_SCHEMA)
    work = new_work_dir(spark, "small-period-test")
    profile = arrival_profile(log, "month")
    most = land_in_order(spark, log, f"{work}/p", f"{work}/s", [d for d, _ in profile], "month",
                         rows=[n for _, n in profile], rows_per_file=2)
    landed = sorted(os.listdir(local_path(f"{work}/p")))
    assert len([f for f in landed if f.startswith("part-00000") and f.endswith(".parquet")]) == 2
    assert most == 4 and spark.read.parquet(f"{work}/p").count() == 8
