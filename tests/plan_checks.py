"""Record the physical plans a query executes and check them for performance anti-patterns."""

import re

from pyspark.sql.classic.dataframe import DataFrame

from tests.support import physical_plan

FORBIDDEN_PLAN_PATTERNS = {
    "a join of all pairs": r"CartesianProduct|BroadcastNestedLoopJoin",
    "row-at-a-time Python": r"BatchEvalPython",
    "a window over one partition": r"Window .*\n.*Sort .*\n.*Exchange SinglePartition",
    "an aggregate that gathers every value": r"partial_(percentile|median|mode|collect_set)\(",
}


def record_plans(monkeypatch):
    """Patch DataFrame actions and return a list that accumulates their physical plans."""
    plans = []

    def with_plan_capture(action):
        def wrapper(df, *args):
            plans.append(physical_plan(df.alias("inspected")))
            return action(df, *args)

        return wrapper

    for name in ("collect", "count", "checkpoint"):
        monkeypatch.setattr(
            DataFrame, name, with_plan_capture(getattr(DataFrame, name))
        )
    monkeypatch.setattr(
        DataFrame, "write", property(with_plan_capture(DataFrame.write.fget))
    )
    return plans


def find_plan_violations(plans):
    return [
        violation
        for violation, pattern in FORBIDDEN_PLAN_PATTERNS.items()
        if re.search(pattern, "\n".join(plans))
    ]
