"""Distributed connected components for graphs that need not fit on a single machine."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.operators.sizing import attach
from staycast.session import checkpoint, ship_package

LINKS_PER_TASK = 250_000
LINK_SCHEMA = "node long, root long"


def build_star_links(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to stars, linking each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src, dst = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``links`` is an edge list with two long columns. Each iteration merges each bucket of links
    into stars, then applies pointer jumping to halve all path lengths. Links are bucketed by their
    larger endpoint, so a very large component stays spread across all buckets and avoids skew.
    """
    ship_package(links.sparkSession)
    node_cols = links.columns
    links = links.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    links = checkpoint(links.filter(F.col("node") != F.col("root")).distinct())
    n_buckets = max(1, math.ceil(links.count() / links_per_task))
    while True:
        bucketed = links.groupBy(
            F.pmod(F.xxhash64("node"), F.lit(n_buckets)).alias("bucket")
        )
        links = checkpoint(bucketed.applyInArrow(_merge_bucket, LINK_SCHEMA))
        if _has_converged(links):
            return links
        parents = links.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        joined = attach(links, parents, ["root"], "left")
        links = joined.select("node", F.coalesce("above", "root").alias("root"))


def _merge_bucket(links: pa.Table) -> pa.Table:
    return pa.table(
        build_star_links(links["node"].to_numpy(), links["root"].to_numpy()),
        ["node", "root"],
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one link."""
    endpoints = links.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("uses"), F.min("side").alias("side")
    )
    return degrees.filter((F.col("uses") > 1) & (F.col("side") == 0)).count() == 0
