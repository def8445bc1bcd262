"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from millrace.operators.common.skew import lookup
from millrace.scratch import TemporaryFolder, materialize
from millrace.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Each node's edges are salted across this many join keys, so a high-degree node doesn't overload one task.
_NUM_SALTS = 256

# Number of Arrow batches of edges that a task holds in memory at a time.
_BATCHES_PER_CHUNK = 50


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Label each ``node`` of the non-null edges ``(a, b)`` with a representative node of its ``component``.

    Each iteration merges every node into its lowest-ranked neighbour under a new random ranking.
    This removes a constant fraction of the nodes regardless of topology, so even a chain converges
    in a logarithmic number of iterations, and completed components drop out immediately. Once at
    most ``edges_per_task`` edges remain, a single task resolves them. The result is materialized,
    as is every iteration, which keeps query plans short and tolerates executor loss.
    """
    spark, merge_maps = edges.sparkSession, []
    with TemporaryFolder(spark, "merges") as work_dir:
        for iteration in itertools.count():
            with TemporaryFolder(spark, "stars") as iteration_dir:
                star_edges = iteration_dir.save(
                    _compress_local_paths(edges, iteration, _BATCHES_PER_CHUNK)
                )
                if star_edges.count() <= edges_per_task:
                    labels = _compress_local_paths(
                        star_edges.coalesce(1), iteration, None
                    ).toDF("node", "component")
                    return materialize(
                        _propagate_labels(labels, merge_maps), "components"
                    )
                merge_maps.append(work_dir.save(_merged(star_edges, iteration)))
                edges = work_dir.save(_contract_edges(star_edges, merge_maps[-1]))


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each pair from ``a`` and ``b`` and return the updated ``roots``: each index's lowest connected index."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _rank(node: str, iteration: int) -> Column:
    return xxhash64(lit(iteration), node)


def _salt(neighbour: str) -> Column:
    return pmod(F.hash(neighbour), lit(_NUM_SALTS))


def _salted_endpoint(node: str, neighbour: str) -> Column:
    return struct(
        col(node).alias("node"),
        col(neighbour).alias("other"),
        _salt(neighbour).alias("salt"),
    )


def _merged(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to its merge target, ``into``, with one row for each salt used by its edges."""
    lowest_ranked = least(
        *[
            struct(_rank(name, iteration).alias("rank"), col(name).alias("node"))
            for name in ("node", "other")
        ]
    )
    return (
        edges.select(
            inline(array(_salted_endpoint("a", "b"), _salted_endpoint("b", "a")))
        )
        .groupBy("node", "salt")
        .agg(F.min(lowest_ranked).alias("nearest"))
        .select(
            "node",
            "salt",
            F.min("nearest").over(Window.partitionBy("node"))["node"].alias("into"),
        )
    )


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    """Replace each endpoint with its merge target, dropping self-loops and duplicate edges."""
    edges = edges.select(
        "a", "b", _salt("b").alias("a_salt"), _salt("a").alias("b_salt")
    )
    for end in ("a", "b"):
        edges = edges.join(
            merge_map.toDF(end, f"{end}_salt", f"{end}_into"), [end, f"{end}_salt"]
        )
    return (
        edges.filter(col("a_into") != col("b_into"))
        .select(
            least("a_into", "b_into").alias("a"),
            greatest("a_into", "b_into").alias("b"),
        )
        .distinct()
    )


def _propagate_labels(labels: DataFrame, merge_maps: list[DataFrame]) -> DataFrame:
    """Propagate labels from the final contracted graph's nodes back to all nodes that were merged into them."""
    for merge_map in reversed(merge_maps):
        labels = (
            lookup(
                merge_map, labels.withColumnRenamed("node", "into"), ["into"], ["node"]
            )
            .select("node", coalesce("component", "into").alias("component"))
            .distinct()
        )
    return labels


def _compress_local_paths(
    edges: DataFrame, iteration: int, batches_per_chunk: int | None
) -> DataFrame:
    """Replace the paths within each task with direct edges to their lowest-ranked node, before the shuffle."""

    def to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(itertools.islice(batches, batches_per_chunk)):
            encoded = pa.concat_arrays(
                [batch[end] for end in ("a", "b") for batch in chunk]
            ).dictionary_encode()
            indices = encoded.indices.to_numpy()
            ranks = np.empty(len(encoded.dictionary), np.int64)
            ranks[indices] = np.concatenate(
                [
                    batch[name].to_numpy()
                    for name in ("a_rank", "b_rank")
                    for batch in chunk
                ]
            )
            rank_order = np.argsort(ranks)
            roots = union_components(
                np.arange(len(ranks)), *np.argsort(rank_order)[indices].reshape(2, -1)
            )
            nodes = encoded.dictionary.take(rank_order)
            yield pa.record_batch([nodes, nodes.take(roots)], names=["a", "b"])

    ranked = edges.select(
        "a",
        "b",
        _rank("a", iteration).alias("a_rank"),
        _rank("b", iteration).alias("b_rank"),
    )
    return ranked.mapInArrow(to_star_edges, edges.select("a", "b").schema)
