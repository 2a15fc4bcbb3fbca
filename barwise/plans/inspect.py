"""Reading physical plans: what a job will shuffle, push down and run outside the JVM.

Used to keep plans honest: no cartesian or nested-loop joins, filters that
reach the Parquet scan, and Python stages only where a recurrence needs one.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

PYTHON_NODES = ("FlatMapGroupsInPandas", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInArrow")
PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def physical_plan(df: DataFrame) -> str:
    """Text of the physical plan Spark chose (before adaptive re-planning)."""
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(df: DataFrame) -> int:
    """Number of hash or round-robin exchanges in the plan (reused exchanges not counted)."""
    return len(re.findall(r"Exchange (hashpartitioning|RoundRobinPartitioning|rangepartitioning)", physical_plan(df)))


def pair_joins(df: DataFrame) -> list[str]:
    """Join nodes that pair every row with every row of the other side."""
    plan = physical_plan(df)
    return [name for name in PAIR_JOINS if name in plan]


def python_stages(df: DataFrame) -> list[str]:
    """Plan nodes that run Python on executors."""
    plan = physical_plan(df)
    return [name for name in PYTHON_NODES if name in plan]


def pushed_filters(df: DataFrame) -> list[str]:
    """The ``PushedFilters`` lists of every Parquet scan in the plan."""
    return re.findall(r"PushedFilters: \[([^\]]*)\]", physical_plan(df))
