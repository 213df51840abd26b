import os

import pytest

from gmvkit.plans import rankings as R
from tests.oracle import assert_same, duck

CASES = [
    (R.top_producers_job, R.TOP_PRODUCERS_SQL),
    (R.top_products_per_producer_job, R.TOP_PRODUCTS_PER_PRODUCER_SQL),
    (R.producer_yearly_revenue_job, R.PRODUCER_YEARLY_REVENUE_SQL),
    (R.top_producers_by_month_job, R.TOP_PRODUCERS_BY_MONTH_SQL),
    (R.product_revenue_ranking_job, R.PRODUCT_REVENUE_RANKING_SQL),
    (R.top_producers_per_subsidiary_job, R.TOP_PRODUCERS_PER_SUBSIDIARY_SQL),
    (R.lost_gmv_by_producer_job, R.LOST_GMV_BY_PRODUCER_SQL),
    (R.gmv_by_producer_day_job, R.GMV_BY_PRODUCER_DAY_SQL),
    (R.gmv_by_product_day_job, R.GMV_BY_PRODUCT_DAY_SQL),
    (R.approved_not_released_job, R.APPROVED_NOT_RELEASED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_medium, job, sql):
    assert_same(job(spark, sf_medium), sf_medium, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "..", "odd") if not os.path.isdir(os.path.join(data_root, "odd")) \
        else os.path.join(data_root, "odd")
    assert_same(job(spark, odd), odd, sql)


def test_top_producers_row_order(spark, sf_medium):
    got = [tuple(r) for r in R.top_producers_job(spark, sf_medium).collect()]
    want = duck(sf_medium).execute(R.TOP_PRODUCERS_SQL).fetchall()
    assert [r[0] for r in got] == [r[0] for r in want]


def test_top_products_row_order(spark, sf_medium):
    got = [tuple(r)[:2] for r in R.top_products_per_producer_job(spark, sf_medium).collect()]
    want = [tuple(r)[:2] for r in duck(sf_medium).execute(R.TOP_PRODUCTS_PER_PRODUCER_SQL).fetchall()]
    assert got == want
