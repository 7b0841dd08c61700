"""Plan shape: no Python evaluation, no cartesian product, no Expand; pushdown reaches the scan."""

import pytest

from riskloom import jobs
from tests.conftest import sf_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin", "Expand")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["inflow_health_slice", "net_inflow", "applicant_count", "older_share",
                                  "distant_share", "delinquency_rate", "vintage_bad_rate",
                                  "complaint_rate", "industry_score_mean", "month_end_history"])
def test_feature_plan_is_pure_jvm(spark, name):
    plan = physical(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    for word in FORBIDDEN:
        assert word not in plan, f"{name}: {word} in plan"


def formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")


def test_observation_cut_and_pruning_reach_the_scan(spark):
    text = formatted(jobs.payment_count(spark, sf_dir("sf0.001")))
    scans = text.split("Scan parquet")[1:]
    pay = [s for s in scans if "Location:" in s[:400] and "payments.parquet" in s.split("Location:")[1][:300]]
    assert pay
    block = pay[0][:2000]
    pushed = block.split("PushedFilters:")[1].splitlines()[0]
    assert "LessThanOrEqual(created_at,2024-09-30T00:00)" in pushed
    assert "EqualTo(status,S)" in pushed
    schema = block.split("ReadSchema:")[1].splitlines()[0]
    assert "order_no" not in schema and "amount" not in schema


def test_matrix_shares_source_aggregates(spark):
    from riskloom.plans import matrix
    from riskloom.plans.context import Context
    from riskloom.sources.tables import Sources
    plan = physical(matrix.feature_matrix(Context.at(Sources(spark, sf_dir("sf0.001")))))
    assert plan.count("FileScan parquet") < 80
    for word in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert word not in plan
