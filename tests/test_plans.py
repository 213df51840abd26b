"""Physical-plan checks: pruning, pushdown, per-group limits, no Cartesian products."""

import pytest

from gmvkit.plans import history, quality, rankings, restatement, snapshot, state
from gmvkit.session import new_work_dir, unique_name
from gmvkit.sinks.fact_table import seed_fact_table
from gmvkit.sources.tables import extract_arrival_day, read_extra_info, read_fact, read_purchase


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_producers_uses_take_ordered_and_reads_needed_columns(spark, sf_small):
    text = plan(rankings.top_producers_job(spark, sf_small))
    assert "TakeOrderedAndProject" in text
    assert "WindowGroupLimit" in text
    assert "prod_item_id" not in text.split("ReadSchema")[1].split("\n")[0]


def test_top_products_limits_per_group_before_the_shuffle(spark, sf_small):
    text = plan(rankings.top_products_per_producer_job(spark, sf_small))
    assert text.count("WindowGroupLimit") >= 2


def test_arrival_slice_pushes_the_day_to_the_scan(spark, sf_small):
    text = plan(extract_arrival_day(spark, sf_small, "2022-03-15")[0])
    assert "PushedFilters: [IsNotNull(transaction_date), EqualTo(transaction_date" in text


def test_period_read_prunes_fact_partitions(spark, sf_small):
    work = new_work_dir(spark, "plan-test")
    table = seed_fact_table(spark, read_fact(spark, sf_small), unique_name("fct_plan"),
                            f"{work}/fct")
    text = plan(history.current_gmv(table.read(), "2023-01-01", "2023-01-31"))
    assert "PartitionFilters: [isnotnull(gmv_date" in text
    assert "2023-01-31" in text.split("PartitionFilters")[1].split("\n")[0] or "19388" in text


@pytest.mark.parametrize("build", [
    lambda s, d: snapshot.gmv_snapshot(read_purchase(s, d), read_extra_info(s, d)),
    lambda s, d: restatement.history_backfill(read_purchase(s, d), read_extra_info(s, d)),
    lambda s, d: restatement.slice_history_replay(read_purchase(s, d), read_extra_info(s, d)),
    lambda s, d: quality.purchase_status_transitions(read_purchase(s, d)),
    lambda s, d: history.gmv_as_of_series(read_fact(s, d)),
])
def test_no_cartesian_product_or_row_python(spark, sf_small, build):
    text = plan(build(spark, sf_small))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_snapshot_window_and_join_share_the_purchase_key_shuffle(spark, sf_small):
    text = plan(snapshot.gmv_snapshot(read_purchase(spark, sf_small),
                                      read_extra_info(spark, sf_small)))
    # one exchange per log on the purchase key, one for the final grouping
    assert text.count("Exchange hashpartitioning(purchase_id") == 2


def test_item_revenue_counts_purchases_per_item_before_the_join(spark, sf_small):
    import re

    text = plan(rankings.top_products_per_producer_job(spark, sf_small))
    assert re.search(r"HashAggregate\(keys=\[producer_id#\d+L, prod_item_id#\d+L, "
                     r"prod_item_partition#\d+\], functions=\[partial_count\(1\)\]", text)


def test_status_transitions_window_by_key_and_segment(spark, sf_small):
    text = plan(quality.purchase_status_transitions_job(spark, sf_small))
    assert "_seg" in text
    assert "CartesianProduct" not in text


def test_end_of_day_states_combine_before_the_shuffle(spark, sf_small):
    states = restatement.end_of_day_states(read_purchase(spark, sf_small),
                                           read_extra_info(spark, sf_small),
                                           restatement.LAST_ARRIVAL_DAY)
    text = plan(states)
    partial = text.index("partial_max(p")
    first_exchange = text.rindex("Exchange hashpartitioning(purchase_id")
    # the partial aggregate is printed below (after) the exchange that feeds the final one
    assert partial > first_exchange


def test_dedup_combines_copies_and_broadcasts_day_counts(spark, sf_small):
    text = plan(state.dedup_log(read_purchase(spark, sf_small)))
    assert text.count("HashAggregate") >= 2
    assert "BroadcastHashJoin" in text


def test_quality_flags_count_copies_map_side(spark, sf_small):
    text = plan(quality.flag_purchase_rows(read_purchase(spark, sf_small)))
    assert "partial_count(1)" in text
    assert "partial_max(transaction_datetime" in text
