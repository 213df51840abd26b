from gmvkit.plans import snapshot
from gmvkit.sources.tables import read_extra_info, read_purchase
from tests.oracle import assert_same


def test_snapshot_matches_sql(spark, sf_medium):
    df = snapshot.gmv_snapshot(read_purchase(spark, sf_medium), read_extra_info(spark, sf_medium))
    assert df.columns == ["gmv_date", "subsidiary", "gmv_total_day", "calculation_timestamp", "is_latest"]
    assert_same(df, sf_medium, snapshot.GMV_SNAPSHOT_SQL)


def test_snapshot_job_stages_and_previews(spark, sf_small):
    df = snapshot.gmv_snapshot_job(spark, sf_small)
    assert df.count() > 0
