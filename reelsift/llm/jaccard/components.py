"""Distributed connected components, computed with joins and aggregations on an edge list.

Each iteration contracts edges within tasks using union-find, then applies hooking and pointer
jumping across tasks. The algorithm converges when every component is a star rooted at its smallest
node, which takes a logarithmic number of iterations in practice.
"""

import math
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from reelsift.llm.batches import map_rows
from reelsift.operators.joins import join_aggregate
from reelsift.runtime import settle

EDGES_PER_TASK = 500_000

_EDGE_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64()})


def connected_components(
    edge_list: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, root) for each non-root node in the two-column `edge_list`.

    The root is the smallest node in the component.
    """

    def contract_edges(edges: Iterator[tuple]) -> Iterator[tuple]:
        for batch in batched(edges, 2 * edges_per_task):
            yield from _union_find(batch)

    edges = edge_list.toDF("node", "root")
    while True:
        n_tasks = math.ceil(edges.count() / edges_per_task)
        edges = settle(
            map_rows(edges.coalesce(max(n_tasks, 1)), contract_edges, _EDGE_SCHEMA)
        )
        if n_tasks <= 1 or _is_star_forest(edges):
            return edges
        edges = settle(_hook_and_jump(edges))


def _union_find(edges: tuple[tuple[int, int], ...]) -> Iterator[tuple[int, int]]:
    parents = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        if min_root != max_root:
            parents[max_root] = min_root
    return ((node, find_root(node)) for node in list(parents))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a parent."""
    members = edges.select("node", lit(1).alias("roots"), lit(0).alias("is_root"))
    roots = edges.select("root", lit(0), lit(1))
    role_count = (F.sum("roots") + F.max("is_root")).alias("roles")
    return (
        members.union(roots)
        .groupBy("node")
        .agg(role_count)
        .filter("roles > 1")
        .isEmpty()
    )


def _hook_and_jump(edges: DataFrame) -> DataFrame:
    """Hook each node's roots onto the smallest one, then apply one round of pointer jumping."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    child = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    hooked = (
        join_aggregate(edges, min_roots, ["node"])
        .select(child, "lowest")
        .toDF("node", "root")
    )
    jumped = join_aggregate(hooked, min_roots.toDF("root", "higher"), ["root"], "left")
    return jumped.select("node", coalesce("higher", "root").alias("root")).distinct()
