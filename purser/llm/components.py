"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from purser.llm.frames import IDS_PER_TASK, Workspace, salted_join


def connected_components(
    pairs: DataFrame, workspace: Workspace, per_task: int = IDS_PER_TASK
) -> DataFrame:
    """Map each `doc_id` to its `component_id`, the smallest id in its connected component.

    The smallest ids themselves are omitted. `pairs` has two id columns. Each iteration and the
    result are materialised in `workspace`. To handle skew, an id with more than `per_task` edges
    is salted across several tasks; `per_task` must be at least 2.
    """
    endpoints = F.greatest(*pairs.columns).alias("child"), F.least(
        *pairs.columns
    ).alias("parent")
    edges = workspace.stage(
        pairs.select(*endpoints).filter("child != parent").distinct()
    )
    while True:
        observation = Observation()
        is_unconverged = F.col("parents") + (F.col("uses") > 0).cast("int") > 1
        nodes = _aggregate_nodes(edges).observe(
            observation,
            F.count_if(is_unconverged).alias("nodes"),
            F.max("parents").alias("most_parents"),
        )
        parents = workspace.stage(nodes.filter("uses > 0").drop("parents"))
        if not observation.get["nodes"]:
            return edges.toDF("doc_id", "component_id")
        large_star_edges = salted_join(edges, parents, "parent", "child", per_task)
        num_salts = math.ceil(observation.get["most_parents"] / per_task)
        salted_edges = large_star_edges.select(
            "child", "lowest", F.pmod(F.xxhash64("parent"), F.lit(num_salts))
        )
        edges = workspace.stage(
            _small_star(salted_edges.toDF("child", "parent", "share"))
        )


def _aggregate_nodes(edges: DataFrame) -> DataFrame:
    """Compute each node's parent count, child count and lowest neighbour, keyed by `parent`."""
    as_child = F.struct(F.col("child").alias("id"), F.lit(True).alias("is_child"))
    as_parent = F.struct(F.col("parent").alias("id"), F.lit(False).alias("is_child"))
    endpoints = edges.select(
        F.inline(F.array(as_child, as_parent)), F.col("parent").alias("lower")
    )
    return endpoints.groupBy(F.col("id").alias("parent")).agg(
        F.count_if("is_child").alias("parents"),
        F.count_if(~F.col("is_child")).alias("uses"),
        F.min("lower").alias("lowest"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each child and its other parents to its lowest parent within each salt (`share`).

    A child whose parents span several salts keeps one per salt, and the next iteration merges them.
    """
    min_parent = F.min("parent").over(Window.partitionBy("child", "share"))
    new_child = F.when(F.col("parent") == min_parent, F.col("child")).otherwise(
        F.col("parent")
    )
    return edges.select(new_child.alias("child"), min_parent.alias("parent")).distinct()
