"""The distributed session jobs agree with plain per-customer window SQL."""

import pytest

from ordervet.plans import fraud, reports, sessions
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    (fraud.fraud_check_job, fraud.FRAUD_CHECK_SQL),
    (sessions.sessionize_job, sessions.SESSIONIZE_SQL),
    (sessions.session_table_job, sessions.SESSION_TABLE_SQL),
    (sessions.branch_by_limit_job, sessions.BRANCH_BY_LIMIT_SQL),
    (reports.verdict_sweep_job, reports.VERDICT_SWEEP_SQL),
    (reports.session_gap_sweep_job, reports.SESSION_GAP_SWEEP_SQL),
    (reports.shipped_despite_fail_job, reports.SHIPPED_DESPITE_FAIL_SQL),
    (reports.fail_by_accumulation_job, reports.FAIL_BY_ACCUMULATION_SQL),
    (reports.customer_fraud_summary_job, reports.CUSTOMER_FRAUD_SUMMARY_SQL),
    (reports.daily_verdicts_job, reports.DAILY_VERDICTS_SQL),
    (reports.product_verdicts_job, reports.PRODUCT_VERDICTS_SQL),
    (reports.session_size_histogram_job, reports.SESSION_SIZE_HISTOGRAM_SQL),
    (reports.unverdicted_orders_job, reports.UNVERDICTED_ORDERS_SQL),
    (reports.repeated_order_ids_job, reports.REPEATED_ORDER_IDS_SQL),
    (reports.lateness_profile_job, reports.LATENESS_PROFILE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)
