import math

from gmvkit.plans import approx as A
from gmvkit.sources.tables import read_extra_info, read_purchase
from tests.oracle import duck

LATEST = """(SELECT * FROM purchase QUALIFY row_number() OVER (
    PARTITION BY purchase_id, purchase_partition ORDER BY transaction_datetime DESC) = 1)"""
SUBSIDIARY = """(SELECT purchase_id, purchase_partition, subsidiary FROM purchase_extra_info
    QUALIFY row_number() OVER (PARTITION BY purchase_id, purchase_partition
                               ORDER BY transaction_datetime DESC) = 1)"""


def test_distinct_producers_within_five_percent(spark, sf_medium):
    got = {r[0]: r[1] for r in A.approx_distinct_producers_by_month_job(spark, sf_medium).collect()}
    exact = dict(duck(sf_medium).execute(f"""
        SELECT CAST(date_trunc('month', release_date) AS DATE), COUNT(DISTINCT producer_id)
        FROM {LATEST} p WHERE purchase_status = 'APROVADA' AND release_date IS NOT NULL
        GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_quantiles_are_data_values_at_the_right_rank(spark, sf_medium):
    rows = A.approx_purchase_value_quantiles_job(spark, sf_medium).collect()
    values = {}
    for sub, amount in duck(sf_medium).execute(f"""
            SELECT x.subsidiary, p.purchase_total_value
            FROM {LATEST} p LEFT JOIN {SUBSIDIARY} x USING (purchase_id, purchase_partition)
            WHERE p.purchase_status = 'APROVADA' AND p.release_date IS NOT NULL""").fetchall():
        values.setdefault(sub, []).append(amount)
    assert {r["subsidiary"] for r in rows} == set(values)
    for r in rows:
        amounts = values[r["subsidiary"]]
        assert r["purchases"] == len(amounts)
        known = sorted(a for a in amounts if a is not None)
        n = len(known)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            if n == 0:
                assert r[col] is None
                continue
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(known) if v == r[col]]
            assert positions, f"{col} is not a data value"
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark, sf_medium):
    got = {r[0]: r[1] for r in A.approx_top_producers_job(spark, sf_medium).collect()}
    per = dict(duck(sf_medium).execute(f"""
        SELECT producer_id, SUM(purchase_total_value) FROM {LATEST} p
        WHERE purchase_status = 'APROVADA'
          AND release_date >= DATE '2021-01-01' AND release_date < DATE '2022-01-01'
        GROUP BY 1""").fetchall())
    total = float(sum(v for v in per.values() if v is not None))
    for producer, revenue in per.items():
        if producer is None or revenue is None:
            continue
        if float(revenue) >= 0.01 * total:
            assert producer in got
            assert abs(got[producer] - float(revenue)) <= 0.01 * abs(float(revenue))
        if float(revenue) < 0.005 * total:
            assert producer not in got


def test_full_sample_is_exact_and_partial_sample_is_unbiased(spark, sf_medium):
    purchase, extra = read_purchase(spark, sf_medium), read_extra_info(spark, sf_medium)
    exact = {(r[0], r[1]): r[2] for r in A.exact_monthly_gmv(purchase, extra).collect()}
    full = {(r["month"], r["subsidiary"]): r["gmv_estimate"]
            for r in A.sampled_gmv_estimate(purchase, extra, fraction=1.0).collect()}
    assert set(full) == set(exact)
    assert all(abs((full[k] or 0.0) - (exact[k] or 0.0)) < 0.01 for k in exact)
    sampled = A.sampled_gmv_estimate(purchase, extra, fraction=0.3).collect()
    big = [r for r in sampled if r["sampled_purchases"] >= 30 and r["gmv_estimate"] is not None]
    assert big
    within = [r for r in big
              if abs(r["gmv_estimate"] - (exact[(r["month"], r["subsidiary"])] or 0.0))
              <= 4 * r["std_error"]]
    assert len(within) >= 0.95 * len(big)
