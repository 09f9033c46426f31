"""Connected components of the sparse link graphs that near-duplicate searches produce."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.arrays import label_connected_components
from kithgraph.llm.frames import discard, broadcast_if_small, snapshot
from kithgraph.plans.scratch import Snapshot

LINKS_PER_TASK = 1_000_000


def _contract_edges(
    batches: Iterator[pa.RecordBatch], at_once: int
) -> Iterator[pa.RecordBatch]:
    """Contract edges in chunks of about ``at_once``, linking each node to its component's minimum within the chunk."""
    while first_batch := next(batches, None):
        links = pa.Table.from_batches(
            [first_batch, *islice(batches, at_once // len(first_batch))]
        )
        nodes, endpoints = np.unique(
            np.concatenate([column.to_numpy() for column in links.columns]),
            return_inverse=True,
        )
        roots = nodes[label_connected_components(len(nodes), *endpoints.reshape(2, -1))]
        yield pa.record_batch(
            {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
        )


def find_component_roots(links: DataFrame) -> Snapshot:
    """Return ``(node, root)`` for each linked non-root node, where the root is its component's minimum node.

    ``links`` has two long-typed columns and should be cheap to scan. Each task first contracts about
    ``LINKS_PER_TASK`` edges. Each iteration then hooks a node's smaller neighbours to their minimum and
    applies one round of pointer jumping, until every component is a star. Chains shrink geometrically,
    and high-degree nodes appear only in aggregates with map-side combining and in joins that Spark can split.
    """
    coalesced = links.coalesce(max(math.ceil(links.count() / LINKS_PER_TASK), 1))
    edges = snapshot(
        coalesced.mapInArrow(
            partial(_contract_edges, at_once=LINKS_PER_TASK), "node long, root long"
        )
    )
    while True:
        min_roots = snapshot(
            edges.rows.groupBy("node").agg(F.min("root").alias("root"))
        )
        if not min_roots.metrics["count"]:
            discard(edges)
            return min_roots
        pointers = broadcast_if_small(min_roots)
        hooked = edges.rows.join(pointers.toDF("node", "least"), "node").selectExpr(
            "if(root = least, node, root) AS node",
            "least AS root",
            "root != least AS moved",
        )
        compressed = hooked.join(
            pointers.toDF("root", "further"), "root", "left"
        ).selectExpr(
            "node",
            "coalesce(further, root) AS root",
            "moved OR further IS NOT NULL AS moved",
        )
        next_edges = snapshot(
            compressed.groupBy("node", "root").agg(F.max("moved").alias("moved")),
            moved=F.max("moved"),
        )
        if not next_edges.metrics["moved"]:
            discard(edges, next_edges)
            return min_roots
        discard(edges, min_roots)
        edges = next_edges


def with_roots(nodes: DataFrame, roots: Snapshot) -> DataFrame:
    """Add ``root`` by joining on ``node``. An isolated node is its own root."""
    return nodes.join(broadcast_if_small(roots), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def assign_component_ids(nodes: DataFrame, roots: Snapshot) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in the component of each row's ``node``."""
    rooted = with_roots(nodes, roots)
    components = rooted.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("members")
    )
    non_singletons = snapshot(components.filter("members > 1").drop("members"))
    joined = rooted.join(broadcast_if_small(non_singletons), "root", "left")
    return joined.withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    ).drop("root")
