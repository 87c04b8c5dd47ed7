"""Connected components of near-duplicates. Edges are contracted within each task before the distributed passes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.arrays import rebatch_by_group
from tillbook.llm.frames import shuffle_cleanup, materialize
from tillbook.plans.components import connected_components

LINKS_SCHEMA = "node long, root long"

_LINKS_PER_TASK = 1 << 19
_LINK_BYTES = 16


def build_spanning_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a spanning forest that links every non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = merge_components(
        np.arange(len(nodes)), endpoints[: len(src)], endpoints[len(src) :]
    )
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def merge_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return `roots`, each node's smallest reachable node, updated with the given edges. Nodes are array indices."""
    while len(src):
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def find_connected_components(links: DataFrame) -> DataFrame:
    """Label each linked `node` with its `component`, identified by the component's smallest node.

    `links` must be materialized and match `LINKS_SCHEMA`.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(
            batches, ["node", "root"], _LINKS_PER_TASK * _LINK_BYTES
        ):
            nodes, roots = build_spanning_stars(
                batch["node"].to_numpy(), batch["root"].to_numpy()
            )
            yield pa.record_batch({"node": nodes, "root": roots})

    contracted_df = links.coalesce(links.count() // _LINKS_PER_TASK + 1).mapInArrow(
        contract_edges, LINKS_SCHEMA
    )
    with shuffle_cleanup(links.sparkSession):
        return connected_components(materialize(contracted_df, "links"), "node", "root")
