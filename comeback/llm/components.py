"""Group duplicates into connected components without materializing every linked pair.

Identical rows share a ``digest`` and are searched once. Each task merges the links it finds into
star graphs and emits one row per linked digest, so a group of n near-duplicates produces O(n) rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from comeback.functions.columns import null_to_zero
from comeback.llm.arrays import to_contiguous_array
from comeback.llm.frames import checkpoint_and_cleanup, store

LINK_SCHEMA = "digest BINARY, root BINARY, n_links LONG"


class LinkAccumulator:
    """Accumulate links between the rows of one task. Rows must have ``digest`` and ``copies`` columns."""

    def __init__(self, rows: pa.Table):
        encoded = to_contiguous_array(rows["digest"]).dictionary_encode()
        self._digests = encoded.dictionary
        self._nodes = encoded.indices.to_numpy()
        self._copies = rows["copies"].to_numpy()
        self._roots = np.arange(len(self._digests))
        self._n_links = np.zeros(len(self._digests), np.int64)

    def add(self, row: int, matched_rows: np.ndarray) -> None:
        """Link a row to its matches. Each pair must be added exactly once across all tasks."""
        node = self._nodes[row]
        neighbours = self._nodes[matched_rows]
        self._n_links[node] += self._copies[matched_rows].sum()
        self._n_links[neighbours] += self._copies[row]
        roots_to_merge = np.zeros(len(self._roots), bool)
        roots_to_merge[self._roots[neighbours]] = True
        self._roots[roots_to_merge[self._roots]] = self._roots[node]

    def table(self) -> pa.Table:
        """Return one ``LINK_SCHEMA`` row per linked digest, rooted at the minimum digest of its local component."""
        linked = np.flatnonzero(self._n_links)
        rows = pa.table(
            {
                "digest": self._digests.take(linked),
                "star": self._roots[linked],
                "n": self._n_links[linked],
            }
        )
        rows = rows.sort_by("digest")
        _, root_indices, star_ids = np.unique(
            rows["star"].to_numpy(), return_index=True, return_inverse=True
        )
        return pa.table(
            {
                "digest": rows["digest"],
                "root": rows["digest"].take(root_indices[star_ids]),
                "n_links": rows["n"],
            }
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the minimum node in its component.

    Roots themselves are omitted. Large-star and small-star steps (Kiveris et al., 2014) alternate until
    the graph is a star forest, which takes few iterations even for long chains. Each step is a partial
    aggregation and a join, so the edges of a high-degree node are not collected in a single task.
    """
    edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    edges = checkpoint_and_cleanup(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(checkpoint_and_cleanup(_large_star(edges))))
    return edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return checkpoint_and_cleanup(
        edges.groupBy("node").agg(F.min("root").alias("least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = edges.join(_get_min_neighbours(edges), "node")
    return joined.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return degrees.filter((col("points") == 1) & (col("degree") > 1)).count() == 0


def add_components(df: DataFrame, links: DataFrame, key: str) -> DataFrame:
    """Replace ``digest`` with ``n_links`` and ``component_id``, the minimum ``key`` in the row's component.

    ``df`` must be materialized, and ``links`` is the union of all :class:`LinkAccumulator` tables. Rows with
    the same digest are also linked to each other; rows with a null digest have no links.
    """
    links = checkpoint_and_cleanup(links)
    roots = connected_components(links.select("digest", "root")).withColumnRenamed(
        "node", "digest"
    )
    with_digest = df.filter(col("digest").isNotNull())
    combined = (
        with_digest.select("digest", key, lit(1).alias("n_links"))
        .unionByName(links.select("digest", "n_links"), allowMissingColumns=True)
        .unionByName(roots, allowMissingColumns=True)
    )
    linked = combined.groupBy("digest").agg(
        F.min(key).alias("first"),
        (F.sum("n_links") - 1).alias("n_links"),
        coalesce(F.min("root"), "digest").alias("root"),
    )
    linked = checkpoint_and_cleanup(linked.filter(col("n_links") > 0))
    component_ids = checkpoint_and_cleanup(
        linked.groupBy("root").agg(F.min("first").alias("component_id"))
    )
    assignments = linked.join(component_ids, "root").select(
        "digest", "n_links", "component_id"
    )
    singleton_defaults = {
        "n_links": null_to_zero("n_links"),
        "component_id": coalesce("component_id", key),
    }
    return (
        df.join(assignments, "digest", "left")
        .withColumns(singleton_defaults)
        .drop("digest")
    )
