"""Every query with reference SQL matches it on the small and the odd tables."""

import pytest

from riskloom import jobs
from riskloom.plans.sql import available, reference_sql
from tests.compare import assert_matches
from tests.conftest import data_root, sf_dir

KEYS = {
    "daily_inflow_series": ["store_id", "day"],
    "month_end_history": ["store_id", "as_of"],
    "net_of_refunds": ["order_no", "store_id", "created_at", "amount"],
    "industry_peer_summary": ["industry_l2"],
    "latest_score": ["app_id"],
    "failed_receipts": ["app_id"],
    "visible_instalments": ["store_id", "loan_id", "tenor", "due_at", "finished_at", "principal"],
    "attribute_complaints": ["app_id", "created_at", "type"],
    "missing_profile": ["column_name"],
    "cardinality_profile": ["column_name"],
    "date_gaps": ["loan_id", "tenor", "due_at", "finished_at"],
    "shift_periods": ["month"],
    "score_before_application": ["app_id"],
    "application_bursts": ["store_id", "started_at"],
    "trouble_sequences": ["case_id"],
    "rejection_cube": ["level", "industry_l2", "product_type", "month"],
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_matches_reference(spark, name, folder):
    import os
    path = sf_dir(folder) if folder != "odd" else os.path.join(data_root(), "odd")
    df = getattr(jobs, name)(spark, path)
    assert_matches(df, reference_sql(name), path, KEYS.get(name, ["store_id"]))
