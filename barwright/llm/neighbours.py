"""Approximate nearest neighbour search using one HNSW graph per shard and merging the results."""

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.llm.arrays import Ragged, lengths_to_offsets
from barwright.llm.hnsw import Graph
from barwright.session import materialize

SHARD_BYTES = 32 * 1024**2

# Shards are not split below this size just to increase parallelism.
_SMALL_SHARD_ROWS = 10_000
_QUERIES_AT_ONCE = 4096
_INDEX = (
    "shard int, dimensions int, degree int, value_bytes int, vectors binary, layer_sizes binary, "
    "neighbours binary, ids binary, id_offsets binary"
)
_FOUND = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    embeddings: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    degree: int = 16,
    build_beam: int = 100,
) -> DataFrame:
    """Build an index over `vec_id` and `embedding`, with one row of flat arrays per shard.

    The result can be saved as is. Every valid row is indexed: it must have an id and a finite,
    non-zero vector with no null elements. Rows are hash-partitioned by id, so duplicate vectors
    spread evenly across shards; within a shard they share one node. Vectors of different
    dimensions get separate graphs. Every query searches every shard, so `shard_bytes`, the size of
    a shard's vectors as doubles, should be as large as task memory allows. Empty input produces an
    index with no shards.
    """
    vectors = _filter_valid_embeddings(embeddings)
    num_rows, num_values = vectors.agg(F.count("*"), F.sum(F.size("vector"))).first()
    parallelism = embeddings.sparkSession.sparkContext.defaultParallelism
    min_shards = min(parallelism, math.ceil(num_rows / _SMALL_SHARD_ROWS))
    num_shards = max(math.ceil(8 * (num_values or 0) / shard_bytes), min_shards, 1)

    def build_shard(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        unique_vectors, node_indices = np.unique(
            _to_matrix(group["vector"]), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(0).permutation(len(unique_vectors))
        graph = Graph.build(unique_vectors[permutation], degree, build_beam)
        node_indices = np.argsort(permutation)[node_indices]
        arrays = {
            "vectors": graph.vectors,
            "layer_sizes": graph.layer_sizes,
            "neighbours": graph.neighbours,
            "ids": group["id"].to_numpy()[np.argsort(node_indices, kind="stable")],
            "id_offsets": lengths_to_offsets(np.bincount(node_indices)),
        }
        sizes = {"degree": degree, "value_bytes": graph.vectors.itemsize}
        metadata = {"shard": [key[0]], "dimensions": [key[1]]}
        metadata |= {name: pa.array([size], pa.int32()) for name, size in sizes.items()}
        return pa.table(
            metadata | {name: [array.tobytes()] for name, array in arrays.items()}
        )

    group_keys = {"shard": _hash_bucket(num_shards), "dimensions": F.size("vector")}
    # Deduplicate first: identical rows share an id, so they would all skew the same shard.
    sharded = vectors.distinct().withColumns(group_keys)
    # Use one task per shard: hash partitioning would give some tasks several shards, and Spark
    # would coalesce small partitions.
    sharded = sharded.repartitionById(num_shards, "shard")
    return materialize(sharded.groupBy(*group_keys).applyInArrow(build_shard, _INDEX))


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam: int = 160,
    skip_own_id: bool = True,
) -> DataFrame:
    """Return the approximate top `k` per query: `query_id`, 1-based `rank`, `vec_id` and `score`.

    `queries` must have `vec_id` and `embedding`. Invalid rows get no results, and for duplicate
    ids the lexicographically smallest vector is used. `score` is the double-precision Euclidean
    distance between the original vectors, with ties broken by the smaller id. An id indexed with
    several vectors is returned once. The result is empty if there are no queries or no shards.

    A wider `beam` improves recall. It is used as given for graphs of up to 10,000 nodes, and is
    scaled with the square root of the graph size above that.
    """
    unique_queries = (
        _filter_valid_embeddings(queries)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graphs, is_query = [], pc.field("id").is_valid()
        for batch in batches:
            graphs += batch.filter(~is_query).to_pylist()
            query_rows = pa.table(batch.select(["id", "vector"])).filter(is_query)
            for start, graph in product(
                range(0, len(query_rows), _QUERIES_AT_ONCE), graphs
            ):
                block = query_rows.slice(start, _QUERIES_AT_ONCE)
                results = _search_graph(graph, block, k, beam, skip_own_id)
                yield from pa.Table.from_batches(
                    results, _FOUND
                ).combine_chunks().to_batches()

    # Each task reads its shard's graphs first and keeps them in memory while streaming the queries.
    replicated_queries = unique_queries.withColumn("shard", _explode_range(num_shards))
    combined = index.unionByName(replicated_queries, allowMissingColumns=True)
    partitioned = combined.repartitionById(num_shards, "shard").sortWithinPartitions(
        "id"
    )
    candidates = partitioned.mapInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _search_graph(
    row: dict, block: pa.Table, k: int, beam: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    block = block.filter(pc.list_value_length(pc.field("vector")) == row["dimensions"])
    if not block.num_rows:
        return
    vectors = np.frombuffer(row["vectors"], f"f{row['value_bytes']}").reshape(
        -1, row["dimensions"]
    )
    graph_arrays = (
        np.frombuffer(row[name], np.int32) for name in ("layer_sizes", "neighbours")
    )
    ids, id_offsets = (
        np.frombuffer(row[name], np.int64) for name in ("ids", "id_offsets")
    )
    beam = max(beam, int(beam * math.sqrt(len(vectors) / _SMALL_SHARD_ROWS)), k + 1)
    nearest_nodes, squared_distances = Graph(
        vectors, row["degree"], *graph_arrays
    ).search(_to_matrix(block["vector"]), beam)

    for query_id, nodes, distances in zip(
        block["id"].to_pylist(), nearest_nodes, np.sqrt(squared_distances), strict=True
    ):
        nodes, distances = nodes[nodes >= 0], distances[nodes >= 0]
        # Each node's ids are sorted ascending, so only the first k + 1 can be in the top k.
        counts = np.minimum(id_offsets[nodes + 1] - id_offsets[nodes], k + 1)
        expanded = Ragged(np.arange(counts.sum()), lengths_to_offsets(counts))
        node_indices = expanded.row_numbers()
        candidate_ids = ids[
            id_offsets[nodes][node_indices]
            + expanded.values
            - expanded.offsets[node_indices]
        ]
        order = np.lexsort((candidate_ids, distances[node_indices]))
        order = order[np.sort(np.unique(candidate_ids[order], return_index=True)[1])]
        order = (order[candidate_ids[order] != query_id] if skip_own_id else order)[:k]
        columns = [
            np.full(len(order), query_id),
            candidate_ids[order],
            distances[node_indices][order],
        ]
        yield pa.record_batch(columns, schema=_FOUND)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>").alias("vector")
    rows = embeddings.select(F.col("vec_id").cast("long").alias("id"), vector)
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return rows.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _hash_bucket(count: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
