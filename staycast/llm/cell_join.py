"""Cosine similarity self-join of unit vectors within index cells, verified in bounded-size tiles.

Each vector is indexed in its nearest cell and, as a query, also probes the next nearest cells. A
pair is found when either vector probes the other's cell. In column names, ``residents`` is the
index side and ``visitors`` is the query side. Tiles emit per-vector link counts and a few star
graphs rather than every matching pair.

Probes use quantised codes of one byte per component. The codes prune pairs that are too far apart
even with worst-case rounding, so a full vector is shuffled only to tiles where it may still match.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm.components import build_star_links
from staycast.llm.words import byte_strings, text_bytes
from staycast.operators.sizing import attach
from staycast.session import ship_package

NO_BALL = -1
TILE_SIDE = 4_000
LINK_RESULT_SCHEMA = "node long, links long, root long"
_TILE_KEY = ["cell", "residents", "visitors"]
_QUERY_BATCH_SIZE = 250


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalise non-zero, finite vectors of equal dimension into a float64 matrix."""
    matrix = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def quantize_int8(vectors: np.ndarray) -> pa.Array:
    """Scale each non-zero vector to a maximum absolute value of 127 and round to int8."""
    codes = np.rint(127 * vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(
        np.int8
    )
    return byte_strings(codes.ravel(), np.arange(len(vectors) + 1) * vectors.shape[1])


def find_links_in_cells(
    cell_assignments: DataFrame,
    nodes: DataFrame,
    threshold: float,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Find similar pairs that share a cell, skipping pairs within the same ``ball``.

    Both inputs have one row per ``node``. ``cell_assignments`` holds its ``code``, ``ball`` and
    ``cells`` (nearest first); ``nodes`` holds its ``vector`` and ``weight`` (row count). Each
    result row either adds ``links`` (the total weight of linked nodes) to a node, or connects it
    to a ``root``.
    """
    ship_package(cell_assignments.sparkSession)

    def prefilter(tile: pa.Table) -> pa.Table:
        ids = tile["node"].to_numpy()
        is_indexed = tile["is_resident"].to_numpy()
        is_candidate = get_candidate_mask(
            tile["code"].combine_chunks(), ids, is_indexed, threshold
        )
        return tile.drop_columns("code").filter(is_candidate)

    def verify(tile: pa.Table) -> pa.Table:
        index_rows = tile.filter(tile["is_resident"])
        return _verify_candidates(
            index_rows, tile.filter(pc.invert(tile["is_resident"])), threshold
        )

    tile_rows = _assign_tiles(cell_assignments, tile_side)
    candidates = tile_rows.groupBy(*_TILE_KEY).applyInArrow(
        prefilter, tile_rows.drop("code").schema
    )
    tiles = attach(nodes.select("node", "weight", "vector"), candidates, ["node"])
    return tiles.groupBy(*_TILE_KEY).applyInArrow(verify, LINK_RESULT_SCHEMA)


def get_candidate_mask(
    codes: pa.Array, node_ids: np.ndarray, is_indexed: np.ndarray, threshold: float
) -> np.ndarray:
    """Flag tile rows that may match another node on the opposite side, with no false negatives.

    Rounding changes each component by at most 0.5, which bounds the angle between a vector and
    its code. The angular threshold is widened by that bound for both vectors in a pair.
    """
    vectors = (
        text_bytes(codes)[0].view(np.int8).reshape(len(codes), -1).astype(np.float64)
    )
    norms = np.linalg.norm(vectors, axis=1)
    vectors /= norms[:, None]
    angle_error = np.arcsin(np.minimum(np.sqrt(vectors.shape[1]) / 2 / norms, 1))
    index_pos = np.flatnonzero(is_indexed)
    query_pos = np.flatnonzero(~is_indexed)
    max_angle = (
        np.arccos(threshold) + angle_error + angle_error[index_pos].max(initial=0)
    )
    min_cosine = np.cos(np.minimum(max_angle, np.pi)) - 1e-9
    index_vectors = vectors[index_pos]
    is_candidate = np.zeros(len(vectors), bool)
    for start in range(0, len(query_pos), _QUERY_BATCH_SIZE):
        batch_pos = query_pos[start : start + _QUERY_BATCH_SIZE]
        is_close = vectors[batch_pos] @ index_vectors.T >= min_cosine[batch_pos, None]
        is_close &= node_ids[batch_pos, None] != node_ids[index_pos]
        is_candidate[batch_pos] = is_close.any(axis=1)
        is_candidate[index_pos] |= is_close.any(axis=0)
    return is_candidate


def _assign_tiles(cell_assignments: DataFrame, tile_side: int) -> DataFrame:
    """Assign nodes to tiles, returning one row per node, tile and side (index or query)."""
    probes = cell_assignments.select("*", F.posexplode("cells").alias("rank", "cell"))
    is_nearest_cell = F.col("rank") == 0
    probes_with_plan = attach(probes, _plan_tiles(probes, tile_side), ["cell", "ball"])

    def build_side(
        is_indexed: bool, num_blocks_col: str, opposite_blocks_col: str
    ) -> DataFrame:
        """Return one row per tile that pairs the vector's block with an opposite-side block."""
        block = F.struct(
            "ball", F.pmod(F.xxhash64("node"), num_blocks_col).alias("block")
        )
        sides = [block, F.explode(opposite_blocks_col)][:: 1 if is_indexed else -1]
        return probes_with_plan.filter(is_nearest_cell | F.lit(not is_indexed)).select(
            "cell",
            sides[0].alias("residents"),
            sides[1].alias("visitors"),
            F.lit(is_indexed).alias("is_resident"),
            "node",
            "code",
            (F.col("cells") if is_indexed else F.slice("cells", 1, 1)).alias("cells"),
        )

    index_rows = build_side(True, "resident_blocks", "visited_by")
    return index_rows.unionByName(build_side(False, "visitor_blocks", "visits"))


def _plan_tiles(probes: DataFrame, tile_side: int) -> DataFrame:
    """Compute each side's block count and the blocks to compare against, per cell and ball."""
    block_counts = probes.groupBy("cell", "ball").agg(
        F.ceil(F.count_if(F.col("rank") == 0) / tile_side).alias("resident_blocks"),
        F.ceil(F.count("*") / tile_side).alias("visitor_blocks"),
    )
    by_cell = block_counts.groupBy("cell").agg(
        F.collect_list(F.struct(*block_counts.columns[1:])).alias("all")
    )

    def get_blocks_to_compare(count_col: str):
        ball = F.col("ball")
        groups = F.filter(
            "all", lambda g: (g[count_col] > 0) & ((g.ball != ball) | (ball == NO_BALL))
        )
        return F.flatten(
            F.transform(
                groups,
                lambda g: F.transform(
                    F.sequence(F.lit(0), g[count_col] - 1),
                    lambda block: F.struct(g.ball.alias("ball"), block.alias("block")),
                ),
            )
        )

    return by_cell.select("cell", "all", F.inline("all")).select(
        *block_counts.columns,
        get_blocks_to_compare("visitor_blocks").alias("visited_by"),
        get_blocks_to_compare("resident_blocks").alias("visits"),
    )


def _verify_candidates(
    index_rows: pa.Table, query_rows: pa.Table, threshold: float
) -> pa.Table:
    index_ids, query_ids = (
        side["node"].to_numpy() for side in (index_rows, query_rows)
    )
    index_weights, query_weights = (
        side["weight"].to_numpy() for side in (index_rows, query_rows)
    )
    index_vectors, query_vectors = (
        normalize_vectors(side["vector"]) for side in (index_rows, query_rows)
    )
    index_probe_cells = (
        pc.list_flatten(index_rows["cells"]).to_numpy().reshape(len(index_ids), -1)
    )
    query_nearest_cells = pc.list_flatten(query_rows["cells"]).to_numpy()
    index_link_counts = np.zeros_like(index_ids)
    query_link_counts = np.zeros_like(query_ids)
    links = index_ids[:0], index_ids[:0]
    for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
        cosines = query_vectors[start : start + _QUERY_BATCH_SIZE] @ index_vectors.T
        query_pos, index_pos = np.divmod(
            np.flatnonzero(cosines >= threshold), len(index_ids)
        )
        query_pos += start
        # Deduplicate pairs that probe each other's cells: keep the one with the smaller query id.
        keep_mask = query_ids[query_pos] < index_ids[index_pos]
        reverse_pairs = np.flatnonzero(query_ids[query_pos] > index_ids[index_pos])
        cells, cell_pos = np.unique(
            query_nearest_cells[query_pos[reverse_pairs]], return_inverse=True
        )
        if len(cells):
            is_probed = np.stack(
                [(index_probe_cells == cell).any(axis=1) for cell in cells]
            )
            keep_mask[reverse_pairs] = ~is_probed[cell_pos, index_pos[reverse_pairs]]
        query_pos = query_pos[keep_mask]
        index_pos = index_pos[keep_mask]
        if len(query_pos):
            np.add.at(query_link_counts, query_pos, index_weights[index_pos])
            np.add.at(index_link_counts, index_pos, query_weights[query_pos])
            links = build_star_links(
                np.append(links[0], query_ids[query_pos]),
                np.append(links[1], index_ids[index_pos]),
            )
    node_ids = np.append(index_ids, query_ids)
    totals = np.append(index_link_counts, query_link_counts)
    node_ids = node_ids[totals > 0]
    totals = totals[totals > 0]
    return pa.table(
        {
            "node": np.append(node_ids, links[0]),
            "links": np.append(totals, np.zeros_like(links[0])),
            "root": np.append(node_ids, links[1]),
        }
    )
