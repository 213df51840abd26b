import pytest

from gmvkit.plans import blocks as B
from tests.oracle import assert_same

NAMES = sorted(n[:-4] for n in dir(B) if n.endswith("_job") and hasattr(B, f"{n[:-4].upper()}_SQL"))


@pytest.mark.parametrize("name", NAMES)
def test_block_matches_sql(spark, sf_medium, name):
    assert_same(getattr(B, f"{name}_job")(spark, sf_medium), sf_medium, getattr(B, f"{name.upper()}_SQL"))
