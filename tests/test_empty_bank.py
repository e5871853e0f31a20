"""Test that iterative jobs and jobs with data-derived parameters handle empty input."""

import pytest

from sportello.jobs import discover_jobs
from tests.support import write_bank

EMPTY_INPUT_ROW_COUNTS = {
    "raw_column_profile": 44,
    "raw_quality_report": 14,
    "approx_channel_overlap": 10,
    "transaction_upsert": 0,
    "monthly_flows_incremental_refresh": 0,
    "customer_window_roll_forward": 0,
    "segment_flow_time_series": 0,
    "customer_rfm_scores": 0,
    "duplicate_customer_clusters": 0,
    "churn_propensity_model": 0,
    "behaviour_segments": 0,
    "value_tier_calibration": 0,
    "credit_score_imputation": 0,
    "segment_volume_forecast": 0,
    "stream_pending_timeouts": 0,
}


@pytest.mark.parametrize("name", EMPTY_INPUT_ROW_COUNTS)
def test_job_handles_empty_input(spark, tmp_path, name):
    result = discover_jobs()[name](spark, write_bank(tmp_path))
    assert len(result.collect()) == EMPTY_INPUT_ROW_COUNTS[name]
