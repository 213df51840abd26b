import os
import subprocess
import sys
import tempfile

from gmvkit.plans.restatement import history_backfill
from tests.fixtures import late_logs


def _run(*args):
    # the web page of each process stays off
    env = dict(os.environ, PYSPARK_SUBMIT_ARGS="--conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=4 pyspark-shell", PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    return subprocess.run([sys.executable, "-m", "gmvkit.cli", *args], capture_output=True,
                          text=True, timeout=600, env=env)


def test_daily_run_writes_versions_and_exits_zero(spark):
    scratch = tempfile.mkdtemp(prefix="gmvkit-cli-")
    purchase, extra = late_logs(spark)
    purchase.write.parquet(f"{scratch}/logs/purchase.parquet")
    extra.write.parquet(f"{scratch}/logs/purchase_extra_info.parquet")
    result = _run("daily-run", "--master", "local[2]", "--data-dir", f"{scratch}/logs",
                  "--table", "fct_cli", "--location", f"{scratch}/fact", "--day", "2023-01-20",
                  "--stamp", "2023-01-21 06:00:00", "--mode", "restate")
    assert result.returncode == 0, result.stderr[-2000:]
    rows = sorted((r["subsidiary"] or "", r["gmv_total_day"])
                  for r in spark.read.parquet(f"{scratch}/fact").collect())
    assert rows == [("", 30.0), ("internacional", 50.0), ("nacional", 100.0)]


def test_daily_run_fails_with_non_zero_status_on_missing_input():
    scratch = tempfile.mkdtemp(prefix="gmvkit-cli-")
    result = _run("daily-run", "--master", "local[1]", "--data-dir", f"{scratch}/absent",
                  "--table", "t_cli", "--location", f"{scratch}/fact",
                  "--day", "2023-01-20", "--stamp", "2023-01-21 06:00:00")
    assert result.returncode != 0


def test_daily_runs_and_catch_up_continue_one_history_across_processes(spark):
    scratch = tempfile.mkdtemp(prefix="gmvkit-cli-")
    purchase, extra = late_logs(spark)
    purchase.write.parquet(f"{scratch}/logs/purchase.parquet")
    extra.write.parquet(f"{scratch}/logs/purchase_extra_info.parquet")
    common = ("--master", "local[2]", "--data-dir", f"{scratch}/logs", "--table", "fct_days", "--location",
              f"{scratch}/fact")
    for day in (20, 21):
        result = _run("daily-run", *common, "--day", f"2023-01-{day}", "--stamp", f"2023-01-{day + 1} 06:00:00")
        assert result.returncode == 0, result.stderr[-2000:]
    result = _run("catch-up", *common)
    assert result.returncode == 0, result.stderr[-2000:]
    columns = ["gmv_date", "subsidiary", "gmv_total_day", "calculation_timestamp", "is_latest"]
    stored = {tuple(r) for r in spark.read.parquet(f"{scratch}/fact").select(*columns).collect()}
    assert stored == {tuple(r) for r in history_backfill(purchase, extra).select(*columns).collect()}
