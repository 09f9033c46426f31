"""Follower-graph analytics on PySpark: counts, ranks, recommendations and incremental updates."""

from kithgraph.operators.graph import Graph
from kithgraph.operators.ranking import pagerank
from kithgraph.operators.structure import graph_size, top_followed
from kithgraph.plans.scratch import temporary_snapshots

__all__ = [
    "Graph",
    "graph_size",
    "pagerank",
    "temporary_snapshots",
    "top_followed",
]
