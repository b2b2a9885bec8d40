"""Plan checks: batch jobs run no Python on executors and never pair rows
without an equality key."""

import contextlib
import io
import os

import pytest

from loyalspark.plans import jobs

# Jobs that write tables or run streams when called; their plans are covered
# by the operators they are built from.
EAGER = {"points_accrual_run", "tier_qualification_run", "points_expiry_run", "quality_scorecard_run",
         "quality_diagnostics", "ingest_raw_tables", "publish_contract_views", "member_mirror_batch",
         "member_mirror_stream", "schema_evolution_append", "member_erasure", "live_transaction_kpis",
         "live_points_balances", "member_history_build", "member_identity_groups", "member_access_request",
         "member_churn_scores", "store_sales_refresh"}

LAZY = sorted(n for n, f in vars(jobs).items()
              if callable(f) and getattr(f, "__module__", "") == jobs.__name__ and n not in EAGER
              and n not in ("on_tables",))


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY)
def test_plan_is_jvm_only_and_keyed(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(getattr(jobs, name)(spark, root))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct"):
        assert bad not in plan, (name, bad)
    assert "BroadcastNestedLoopJoin" not in plan, name
