"""Subtree sums for every node of a forest, computed by centroid decomposition.

A component's centroid is its deepest node whose subtree holds more than half of the component's load.
Removing it leaves an upper component and one component per child, none with over half of the load. The
centroid and its child components are in the subtree of every node from the centroid up to the component
root, so their totals are added to those nodes. Each subcomponent is then split in the same way.

The number of iterations is therefore logarithmic in the load, regardless of tree depth or width. Components
with more than ``MAX_TASK_NODES`` nodes are split using joins; smaller ones are processed in batches within tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.arrays import resolve_roots, rebatch_by_key
from kithgraph.llm.frames import discard, broadcast_if_small, snapshot
from kithgraph.plans.scratch import Snapshot

MAX_TASK_NODES = 512


def sum_descendants(
    parents: np.ndarray, loads: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``values`` over each node's descendants. A root is its own parent."""
    nodes = np.arange(len(parents))
    loads = loads.copy()
    sums = np.zeros_like(values)
    roots = resolve_roots(parents)
    while (parents != nodes).any():
        on_path = 2 * loads > loads[roots]
        is_ancestor = np.zeros(len(nodes), dtype=bool)
        is_ancestor[parents[on_path & (parents != nodes)]] = True
        is_centroid = on_path & ~is_ancestor
        parents = np.where(is_centroid | is_centroid[parents], nodes, parents)
        new_roots = resolve_roots(parents)

        is_detached = is_centroid | (new_roots != roots)
        totals = np.zeros_like(values)
        cut_loads = np.zeros_like(loads)
        np.add.at(totals, roots[is_detached], values[is_detached])
        cut_loads[roots[is_centroid]] = loads[is_centroid]
        sums[on_path] += totals[roots[on_path]]
        sums[is_centroid] -= values[is_centroid]
        loads[is_ancestor] -= cut_loads[roots[is_ancestor]]
        roots = new_roots
    return sums


def _split_at_centroids(nodes: DataFrame, routes: DataFrame) -> Snapshot:
    """Add ``on_path``, ``centroid`` and ``part``, the new component root of each node in the centroid's subtree."""
    # Materialise first: Spark would not split a skewed component in a join that feeds an aggregate on the same key.
    materialised = snapshot(
        nodes.withColumn("on_path", 2 * F.col("load") > F.col("whole_load")).drop(
            "whole_load"
        )
    )
    flagged = materialised.rows
    deepest = F.max(F.struct("depth", "node", "load")).alias("centroid")
    centroids = snapshot(
        flagged.filter("on_path")
        .groupBy("component")
        .agg(deepest)
        .withColumn("step", F.col("centroid.depth") + 1)
    )
    route_steps = routes.selectExpr(
        "route", "depth AS step", "node AS branch", "parent AS fork"
    )
    branches = route_steps.join(broadcast_if_small(centroids), "step", "left_semi")
    joined = flagged.join(broadcast_if_small(centroids), "component").join(
        branches, ["route", "step"], "left"
    )
    part_sql = "CASE WHEN node = centroid.node THEN node WHEN depth >= step AND fork = centroid.node THEN branch END"
    split = snapshot(
        joined.select(*flagged.columns, "centroid", F.expr(part_sql).alias("part"))
    )
    discard(materialised, centroids)
    return split


def _propagate_subtree_totals(
    split_nodes: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Add each detached subtree's totals to the nodes from its centroid up to the root, and reassign components."""
    detached = split_nodes.filter(F.col("part").isNotNull()).groupBy("component")
    totals = snapshot(
        detached.agg(
            F.struct(*(F.sum(name).alias(name) for name in value_cols)).alias("total")
        )
    )
    is_ancestor = F.col("on_path") & F.col("part").isNull()
    is_centroid = F.col("on_path") & F.col("part").isNotNull()
    updates = {
        "component": F.coalesce("part", "component"),
        "load": F.col("load")
        - F.when(is_ancestor, F.col("centroid.load")).otherwise(0),
    }
    for name in value_cols:
        total = F.col("total")[name]
        increment = (
            F.when(is_ancestor, total)
            .when(is_centroid, total - F.col(name))
            .otherwise(0)
        )
        updates[f"{name}_sum"] = F.col(f"{name}_sum") + increment
    updated = split_nodes.join(broadcast_if_small(totals), "component").withColumns(
        updates
    )
    return updated.drop("on_path", "centroid", "part", "total")


def _sum_subtrees_locally(nodes: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "component"):
            indices = (
                pc.index_in(table["parent"], table["node"].combine_chunks())
                .fill_null(0)
                .to_numpy()
            )
            parents = np.where(
                pc.equal(table["node"], table["component"]).to_numpy(),
                np.arange(len(table)),
                indices,
            )
            values = np.column_stack([table[name].to_numpy() for name in value_cols])
            for name, increment in zip(
                value_cols, sum_descendants(parents, table["load"].to_numpy(), values).T
            ):
                col_index = table.schema.get_field_index(f"{name}_sum")
                table = table.set_column(
                    col_index,
                    table.field(col_index),
                    pc.add(table[col_index], pa.array(increment)),
                )
            yield from table.to_batches()

    return (
        nodes.repartition("component")
        .sortWithinPartitions("component")
        .mapInArrow(sum_partition, nodes.schema)
    )


def compute_subtree_sums(
    nodes: DataFrame, routes: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Replace each long-typed column in ``value_cols`` with its sum over the node and all its descendants.

    ``nodes`` has ``node``, ``parent``, ``depth``, ``component`` (the root of its tree), ``load`` (the subtree
    sum of any positive weights) and ``route``, the id of a path from the root through the node.
    ``routes`` lists those paths as ``(route, depth, node, parent)``, so finding an ancestor takes one lookup.
    Both should be cheap to scan. ``component`` and ``load`` are dropped; other columns are preserved.
    """
    state = nodes.withColumns({f"{name}_sum": F.col(name) for name in value_cols})
    split = None
    small_components = []
    while True:
        sizes = state.groupBy("component").agg(
            F.count("*").alias("size"), F.max("load").alias("whole_load")
        )
        large_components = snapshot(
            sizes.filter(F.col("size") > MAX_TASK_NODES).drop("size")
        )
        if not large_components.metrics["count"]:
            break
        small_components.append(
            snapshot(
                state.join(
                    broadcast_if_small(large_components), "component", "left_anti"
                )
            )
        )
        prev_split = split
        split = _split_at_centroids(
            state.join(broadcast_if_small(large_components), "component"), routes
        )
        if prev_split:
            discard(prev_split)
        state = _propagate_subtree_totals(split.rows, value_cols)
    summed = _sum_subtrees_locally(
        (
            state.unionByName(Snapshot.union(small_components))
            if small_components
            else state
        ),
        value_cols,
    )
    result = summed.withColumns({name: F.col(f"{name}_sum") for name in value_cols})
    return result.select(*nodes.drop("component", "load").columns)
