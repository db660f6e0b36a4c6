"""Near-duplicate embeddings by an inverted multi-index, with every link verified.

The index proposes pairs, and the exact cosine decides. Two kinds of large group cost only linear
work. Equal vectors are merged first. And vectors within half the linking angle of one centre are
all linked to each other by the triangle inequality, so such a *ball* is counted, not compared.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.hashing import row_fingerprint
from staycast.llm import runs
from staycast.llm.cell_join import (
    LINK_RESULT_SCHEMA,
    NO_BALL,
    TILE_SIDE,
    quantize_int8,
    find_links_in_cells,
    normalize_vectors,
)
from staycast.llm.components import connected_components
from staycast.llm.multi_index import MultiIndex
from staycast.operators.ordering import sample_rows
from staycast.operators.sizing import attach, collect_bounded, local_table
from staycast.session import ship_package
from staycast.sources.files import stage_table

# Each length of vector gets an index of its own.
MAX_VECTOR_LENGTHS = 1_000
_CALIBRATION_VECTORS = 2_000
_SAMPLED_BALL_MEMBERS = 4


@dataclass(frozen=True)
class IndexSettings:
    """How the index is fitted and searched.

    ``target_recall`` is for pairs right at the threshold; closer pairs are found more often. The
    codebooks learn from at most ``sample_size`` vectors, and are sized for ``cell_size`` vectors in
    a cell.
    """

    target_recall: float = 0.95
    sample_size: int = 50_000
    cell_size: int = 400
    tile_side: int = TILE_SIDE
    seed: int = 0


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``, and group what the links connect.

    Returns ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the smallest id
    reachable) and ``kept`` (that id is the row's own) for every row of ``vec_id``, ``embedding``.

    A vector that is null, empty or zero, or has a null or non-finite component, links with nothing.
    Vectors of different lengths never link. Repeated rows are copies and link with each other. A
    row with a null id takes part but is never kept.
    """
    rows = _with_digests(embeddings)
    nodes = (
        rows.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.first("vector"), F.count("*"), F.min("vec_id"))
        .toDF("digest", "vector", "weight", "id")
    )
    nodes = stage_table(
        nodes.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )
    length = F.size("vector")
    lengths = nodes.groupBy(length.alias("length")).count().filter("count > 1")
    findings = [
        _find_links(
            nodes.filter(length == row["length"]), row["count"], threshold, settings
        )
        for row in collect_bounded(
            lengths, MAX_VECTOR_LENGTHS, "vector lengths"
        ).to_pylist()
    ]
    nothing = local_table(embeddings.sparkSession, [], LINK_RESULT_SCHEMA)
    findings = stage_table(
        reduce(DataFrame.unionByName, findings, nothing), "vector-links"
    )

    linked = (
        nodes.join(
            findings.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .withColumn("n_links", F.zeroifnull("links") + F.col("weight") - 1)
        .filter(F.col("n_links") > 0)
        .join(connected_components(findings.select("node", "root")), "node", "left")
        .select("digest", "id", "n_links", F.coalesce("root", "node").alias("root"))
    )
    names = linked.groupBy("root").agg(F.min("id").alias("component_id"))
    groups = attach(linked, names, ["root"]).select("digest", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return attach(rows.drop("vector"), groups, ["digest"], "left").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def _with_digests(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``vector``, and its ``digest``, which is null if it has no direction."""
    rows = embeddings.select("vec_id", F.col("embedding").alias("vector"))
    # NaN sorts above infinity.
    largest = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    usable = (largest > 0) & (largest < math.inf) & ~F.exists("vector", F.isnull)
    return rows.withColumn(
        "digest", F.when(usable, row_fingerprint([rows.schema["vector"]]))
    )


def _find_links(
    nodes: DataFrame, count: int, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Index ``count`` distinct vectors of one length, and find the links among them."""
    random = np.random.default_rng(settings.seed)
    drawn = sample_rows(
        nodes.select("digest"), "digest", settings.sample_size, settings.seed
    )
    sample = (
        nodes.join(F.broadcast(drawn), "digest").select("digest", "vector").toArrow()
    )
    sample = normalize_vectors(sample.sort_by("digest")["vector"])
    index = MultiIndex.fit(
        sample, max(8, math.isqrt(count // settings.cell_size)), random
    )
    few = sample[:_CALIBRATION_VECTORS]
    depth = index.calibrate_depth(few, threshold, settings.target_recall, random)

    place = _assign_cells(
        nodes, index, depth, _find_ball_centres(few, threshold), threshold
    )
    placed = nodes.select("node", "weight", place.alias("place"))
    placed = stage_table(placed.select("node", "weight", "place.*"), "placed-vectors")
    # One row per ball, and there are fewer balls than calibration vectors.
    balls = placed.filter(F.col("ball") != NO_BALL).groupBy("ball")
    balls = F.broadcast(
        balls.agg(F.sum("weight").alias("total"), F.min("node").alias("root"))
    )
    in_balls = placed.join(balls, "ball").select(
        "node", (F.col("total") - F.col("weight")).alias("links"), "root"
    )
    return find_links_in_cells(
        placed, nodes, threshold, settings.tile_side
    ).unionByName(in_balls)


def _assign_cells(
    nodes: DataFrame,
    index: MultiIndex,
    depth: int,
    centres: np.ndarray,
    threshold: float,
) -> Column:
    """The ``cells`` that a vector visits, the ``ball`` that it lies in, and its ``code``."""
    ship_package(nodes.sparkSession)
    fitted = nodes.sparkSession.sparkContext.broadcast((index, centres))

    @F.arrow_udf("struct<cells: array<long>, ball: long, code: binary>")
    def place(vectors: pa.Array) -> pa.Array:
        (grid, balls), rows = fitted.value, normalize_vectors(vectors)
        cells = runs.to_lists(
            grid.nearest_cells(rows, depth).ravel(), np.full(len(rows), depth)
        )
        rim = np.full(len(rows), _ball_cosine(threshold))
        ball = np.column_stack([rim, rows @ balls.T]).argmax(axis=1) + NO_BALL
        placement = {"cells": cells, "ball": ball, "code": quantize_int8(rows)}
        return pa.record_batch(placement).to_struct_array()

    return place("vector")


def _ball_cosine(threshold: float) -> float:
    """The cosine of half the linking angle, raised a little against rounding."""
    return math.sqrt((1 + threshold) / 2) + 1e-9


def _find_ball_centres(sample: np.ndarray, threshold: float) -> np.ndarray:
    """The mean directions of the crowds in a sample. Any large group of near copies shows in it."""
    near, centres = sample @ sample.T >= threshold, []
    crowding = near.sum(axis=1)
    while crowding.max() >= _SAMPLED_BALL_MEMBERS:
        crowd = np.flatnonzero(near[crowding.argmax()])
        centre = sample[crowd].mean(axis=0)
        centres.append(centre / max(np.linalg.norm(centre), 1e-12))
        crowding -= near[:, crowd].sum(axis=1)
        near[:, crowd] = False
    return np.reshape(centres, (-1, sample.shape[1]))


def measure_recall(
    embeddings: DataFrame,
    groups: DataFrame,
    threshold: float = 0.9,
    probes: int = 1_000,
) -> float:
    """The share of true links that ``groups`` counts, for a sample of ``probes`` vectors.

    Each of them is compared with every row by brute force. Ids must be unique, and vectors of one
    length. Without true links the recall is 1.
    """
    ship_package(embeddings.sparkSession)
    rows = _with_digests(embeddings).dropna(subset="digest")
    asked = groups.join(
        F.broadcast(sample_rows(rows, "vec_id", probes, seed=1)), "vec_id"
    )
    asked = asked.select("vector", "n_links").toArrow()
    if not len(asked):
        return 1.0
    vectors = embeddings.sparkSession.sparkContext.broadcast(
        normalize_vectors(asked["vector"])
    )

    @F.arrow_udf("long")
    def close_probes(batch: pa.Array) -> pa.Array:
        return pa.array(
            (normalize_vectors(batch) @ vectors.value.T >= threshold).sum(axis=1)
        )

    true_links = rows.agg(F.sum(close_probes("vector"))).first()[0] - len(asked)
    return int(asked["n_links"].to_numpy().sum()) / true_links if true_links else 1.0
