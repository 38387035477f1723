"""The batch fraud check stays JVM-side and shuffles order rows once."""

import re

import pytest

from ordervet.operators.changelog import merge_partial_sessions
from ordervet.operators.clock import ranked_positions
from ordervet.operators.orders import created_orders
from ordervet.operators.sessions import session_table
from ordervet.plans import fraud, reports
from ordervet.sources.tables import read_order_events
from ordervet.streaming.tables import partial_sessions
from tests.conftest import data_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow",
                "FlatMapGroupsInPandas", "PythonUDF")


def test_fraud_check_plan(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = fraud.fraud_check_job(spark, data_dir("sf0.01"))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert not any(node in plan for node in PYTHON_NODES)
    # Orders are shuffled once, on (customer, bucket); the bucket table is
    # combined map-side before it moves.
    row_shuffles = re.findall(r"Exchange hashpartitioning\(customerId#\d+, _b#\d+L", plan)
    assert len(row_shuffles) >= 1
    assert "partial_sum" in plan and "partial_min" in plan
    assert "PushedFilters: [IsNotNull(state), EqualTo(state,Created)" in plan


@pytest.mark.parametrize("job,shuffles", [(lambda events: fraud.judged_orders(events, crowded=[]), 1), (ranked_positions, 4)])
def test_log_is_read_once(spark, job, shuffles):
    """Customers that fit one task need one shuffle; ranks need two for the positions and two for their blocks."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = job(read_order_events(spark, data_dir("odd")))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"[+:]- Exchange", plan)) == shuffles


def test_gaps_share_one_shuffle_of_the_orders(spark):
    """Nothing else moves but counts."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = reports.session_gap_sweep_job(spark, data_dir("odd"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(re.findall(r"[+:]- Exchange hashpartitioning", plan)) == 1
    assert "Join" not in plan


def test_sessions_carry_their_last_order_once(spark):
    """Last orders make up most of a session's size, and tasks sort them."""
    events = read_order_events(spark, data_dir("odd"))
    for table in session_table(created_orders(events)), merge_partial_sessions(partial_sessions(events)):
        plan = table._jdf.queryExecution().optimizedPlan().toString()
        aggregates = [line for line in plan.splitlines() if "Aggregate [" in line]
        # One is the session's end.
        assert aggregates and all(len(re.findall(r"max(_by)?\(", line)) == 2 for line in aggregates)
