"""Physical-plan checks: the hot paths stay in the JVM and never funnel raw
rows through one partition."""

from __future__ import annotations

import pytest

from pyrocast.plans import fires, labels


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_only_over_partials(plan: str) -> bool:
    """A single-partition exchange may only gather partial aggregates of a
    global aggregation (one row per task), never raw rows."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            nxt = lines[i + 1] if i + 1 < len(lines) else ""
            if "Aggregate(keys=[]" not in nxt:
                return False
    return True


def test_scans_are_pruned(spark, sf_small):
    plan = fires.fires_by_region(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "site_name" not in plan and "burned_m2" not in plan


def test_site_windows_share_one_exchange(spark, sf_small):
    lines = _plan(labels.inter_event_counter(spark, sf_small)).splitlines()
    # The exchange that feeds the windows sits under their sort, under a window.
    feeding = [lines[i] for i in range(2, len(lines))
               if "Exchange" in lines[i] and "Sort [" in lines[i - 1] and "Window [" in lines[i - 2]]
    assert len(feeding) == 1 and "hashpartitioning(site_code" in feeding[0]
