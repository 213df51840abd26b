import os

import pytest

from gmvkit.plans import statements as ST
from tests.fixtures import late_logs
from tests.oracle import assert_same

CASES = [
    (ST.producer_monthly_statement_job, ST.PRODUCER_MONTHLY_STATEMENT_SQL),
    (ST.refund_cohorts_job, ST.REFUND_COHORTS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf_medium, job, sql):
    assert_same(job(spark, sf_medium), sf_medium, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_same(job(spark, odd), odd, sql)


def test_worked_case_and_empty_log(spark):
    purchase, _ = late_logs(spark)
    (row,) = ST.producer_monthly_statement(purchase).collect()
    # purchases 1, 3, 5 and 6 count at the end of January; 2 was refunded within the month
    assert [float(x) for x in row[2:]] == [0, 142, 0, 142]
    (row,) = ST.refund_cohorts(purchase).collect()
    assert [float(x) for x in row[1:]] == [0, 6, 1191, 1, 50]
    for report in (ST.producer_monthly_statement, ST.refund_cohorts):
        assert report(purchase.limit(0)).count() == 0
