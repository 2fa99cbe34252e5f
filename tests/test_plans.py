"""Physical plans: scoring shuffles no rows and reads its measurements in Arrow batches."""

from __future__ import annotations

from treeline.operators import scoring
from treeline.plans import reports
from treeline.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_single_tree_scoring_is_a_projection(spark, small):
    df = scoring.score_with_tree(read_table(spark, small, "observations"), read_table(spark, small, "tree_nodes"),
                                 "petal_tree", 11)
    plan = _plan(df)
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan


def test_routed_scoring_does_not_shuffle_observations(spark, small):
    df = reports.score_by_model_key(spark, small)
    plan = df._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "BroadcastHashJoin" in text and "BatchEvalPython" not in text
    # Every shuffle in the plan sits on the registry side, below the broadcast.
    for line in text.splitlines():
        if "Exchange hashpartitioning" in line:
            assert "obs_id" not in line


def test_log_signing_has_no_python(spark, small):
    plan = _plan(reports.export_log_records(spark, small))
    assert "EvalPython" not in plan
