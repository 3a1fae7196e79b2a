"""Physical plans: built-in expressions only, filters pushed to the scan, no single-task stages."""

from __future__ import annotations

import pytest

from hearthline import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["state_dashboard", "open_house_turnout", "office_monthly_growth",
                                  "staged_feed", "feed_quarantine"])
def test_no_python_evaluation(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_closed_filter_and_pruning_reach_the_scan(spark, sf001):
    text = plan_text(jobs.state_dashboard(spark, sf001))
    assert "EqualTo(status,Closed)" in text
    assert "ReadSchema: struct<transaction_id:bigint,closing_agent_id:bigint,agreed_price:decimal(12,2),status:string>" in text


def test_staging_never_gathers_into_one_partition(spark, sf001):
    text = plan_text(jobs.staged_feed(spark, sf001))
    assert "SinglePartition" not in text
