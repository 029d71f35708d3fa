"""Exact nearest-neighbour search for dense vectors, where spatial partitioning cannot prune.

Every query block must be compared with every point block, so computation is quadratic, but data
movement need not be. Both sides are shuffled once into large serialized blocks. Each task then
reads one query block and a sequence of point blocks from storage, and maintains a running top k.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    monotonically_increasing_id,
    pmod,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from reelsift.operators.blocks import (
    PACKED_SCHEMA,
    map_partitions,
    packed_table,
    to_numpy,
    deserialize_blocks,
)
from reelsift.operators.neighbours import (
    BlockSearch,
    neighbour_type,
    without_surplus_copies,
)
from reelsift.operators.ordering import top_k_per_group
from reelsift.runtime import materialize, get_task_count

# Limits memory use: a search copies its point block several times, and Spark batches many blocks.
BLOCK_ROWS = 8_192
POINT_BLOCKS_PER_TASK = 16
_MIN_QUERY_ROWS = 256
_IDS_PER_PARTITION = 2**33


def dense_neighbours(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    *,
    decimals: int | None = None,
    exclude_self: bool = False,
) -> DataFrame:
    """Compute `nearest_neighbours` by brute force. Float features are compared as doubles."""
    search = BlockSearch(k + exclude_self, decimals, exclude_same_fold=False)
    points = without_surplus_copies(points.select("key", "label", "features"), search.k)
    num_queries = queries.count()
    num_point_blocks = math.ceil(points.count() / BLOCK_ROWS)
    parallelism = min(
        get_task_count(queries.sparkSession), num_queries // _MIN_QUERY_ROWS
    )
    num_query_blocks = max(math.ceil(num_queries / BLOCK_ROWS), parallelism)
    query_blocks_df = _pack_blocks(
        queries.select("key", "features"), num_query_blocks, per_task=1
    ).toDF("asked")
    point_blocks_df = _pack_blocks(points, num_point_blocks, POINT_BLOCKS_PER_TASK)

    candidate_field = StructField("candidate", neighbour_type(points))
    schema = StructType([queries.schema["key"], candidate_field]).toNullable()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = None
        for batch in batches:
            top_k = top_k or _TopKAccumulator(
                next(deserialize_blocks([{"block": batch["asked"]}])), search
            )
            for block in deserialize_blocks([batch]):
                top_k.meet(block)
        if top_k:
            yield from top_k.table().cast(to_arrow_schema(schema)).to_batches()

    # Each task joins one partition from each side, so it sees a single query block.
    pairs_df = point_blocks_df.join(query_blocks_df.hint("shuffle_replicate_nl"))
    is_first_in_partition = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    search_input_df = pairs_df.withColumn(
        "asked", when(is_first_in_partition, col("asked"))
    )
    candidates_df = map_partitions(search_input_df, search_partition, schema)
    if exclude_self:
        candidates_df = candidates_df.where("key != candidate.key")
    sorted_candidates = sort_array(collect_list("candidate")).alias("neighbours")
    top_k_df = (
        top_k_per_group(candidates_df, ["key"], ["candidate"], k)
        .groupBy("key")
        .agg(sorted_candidates)
    )
    neighbours = coalesce("neighbours", array()).alias("neighbours")
    return queries.join(top_k_df, "key", "left").select(*queries.columns, neighbours)


def _pack_blocks(rows: DataFrame, count: int, per_task: int) -> DataFrame:
    """Hash-partition `rows` into `count` serialized Arrow tables, `per_task` per partition."""
    count = max(count, 1)
    bucketed_df = rows.withColumn("block_no", pmod(F.hash("key"), count))
    groups = bucketed_df.repartitionById(
        math.ceil(count / per_task), "block_no"
    ).groupBy("block_no")
    return materialize(groups.applyInArrow(packed_table, PACKED_SCHEMA))


def _cast_features_to_double(block: pa.Table) -> pa.Table:
    features = block["features"].cast(pa.list_(pa.float64()))
    return block.drop_columns("features").append_column("features", features)


class _TopKAccumulator:
    """Tracks the k nearest candidates for each query in a block across successive point blocks."""

    def __init__(self, queries: pa.Table, search: BlockSearch):
        self._queries = _cast_features_to_double(queries)
        self._search = search
        self._radius = np.full(len(queries), np.inf)
        self._found = []

    def meet(self, points: pa.Table) -> None:
        nearest, _ = self._search.nearest(
            self._queries, _cast_features_to_double(points), self._radius
        )
        candidates = pa.table(
            {"query": nearest.value_parent_indices(), "candidate": nearest.flatten()}
        )
        sort_keys = [
            "query",
            *(("candidate", name) for name in ("squared_distance", "key")),
        ]
        merged = pa.concat_tables([*self._found, candidates])
        merged = merged.sort_by([(pc.field(name), "ascending") for name in sort_keys])

        query_idx = to_numpy(merged["query"])
        rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        is_kth = rank == self._search.k - 1
        distances = to_numpy(pc.struct_field(merged["candidate"], "squared_distance"))
        self._radius[query_idx[is_kth]] = distances[is_kth] + self._search.slack
        self._found = [merged.filter(rank < self._search.k)]

    def table(self) -> pa.Table:
        (candidates,) = self._found
        keys = self._queries["key"].take(candidates["query"])
        return pa.table({"key": keys, "candidate": candidates["candidate"]})
