"""Physical plans: JVM-only expressions, partial aggregation, pruned scans."""

from __future__ import annotations

import uuid

import pytest

from clickfunnel.plans import batch, operations

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

JOBS = [
    batch.hourly_funnel,
    batch.validation_summary,
    batch.distinct_visitors,
    batch.top_products_daily,
    batch.sliding_funnel,
    operations.hourly_funnel_from_topic,
    operations.rollup_reconciliation,
    operations.with_source_props,
    operations.offset_ledger_audit,
    operations.promo_terms_mismatch,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_on_executors(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_rollup_aggregates_before_the_shuffle(spark, sf001):
    plan = batch.hourly_funnel(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan


def test_a_restart_leaves_topic_values_in_place(spark, sf001):
    plan = _plan(operations.stream_restart_read(spark, sf001))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_stamping_events_needs_no_window(spark, sf001):
    assert "Window" not in _plan(operations.with_source_props(spark, sf001))


def test_scan_reads_only_the_text_column(spark, sf001):
    plan = _plan(batch.hourly_funnel(spark, sf001))
    assert "ReadSchema: struct<value:string>" in plan
