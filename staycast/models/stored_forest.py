"""Forests whose size their settings do not bound, kept in a table at every size.

Each tree is stored as pieces that are ordinary trees and add up to it: its trunk, which gives 0
where a branch continues, and the branches, each with the path that leads to it. Anything that is a
sum over trees, such as a score, a gain or a Shapley value, is thus a sum over pieces. Pieces are
dealt to shards, and blocks of rows visit the shards that they need. Where each row needs dozens of
outputs, the pieces visit the rows instead.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staycast.models.binning import Binning
from staycast.models.blocks import from_payload, records, to_payload
from staycast.models.classifiers import Classifier
from staycast.models.tree_swaps import FeatureSwapEvaluator
from staycast.models.trees import (
    NODE_DTYPE,
    WAITING,
    route,
    rows_by_node,
    sum_gains_by_slot,
    sum_of_leaves,
)
from staycast.operators.sizing import cogroup_with_shards, task_count_for_size
from staycast.session import checkpoint, map_batches

SUBTREE_SCHEMA = "tree long, node long, nodes long, piece binary"
# The ``node`` of the piece that is a trunk. A branch has that of its place in the trunk.
TRUNK = -1

# Nodes take 40 bytes. Trunks are sent to the tasks in batches, and shards are sized to fit one.
BATCH_NODES = 2_500_000
SHARD_NODES = 500_000
MIN_SHARDS = 8
ROWS_PER_TASK = 60_000
# A task holds about this much of rows and their sums while all the pieces pass by.
SWEEP_BYTES = 128 << 20

# Pieces are added up in no fixed order. On this grid the sums are exact, so equal rows tie.
_QUANTIZATION_STEP = 2.0**-42
# What scoring needs of a node.
_COMPACT_NODE_DTYPE = np.dtype(
    [("slot", "<i4"), ("left", "<i4"), ("border", "u1"), ("value", "<f8")]
)

# An encoder turns a task's batches into pairs of any context and an encoded matrix. A finisher
# turns that context, and what the forest gives for the matrix, into result rows.
Encoder = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[object, np.ndarray]]]
OutputBuilder = Callable[[object, np.ndarray], pa.RecordBatch]
Term = Callable[[Sequence[np.ndarray], np.ndarray], np.ndarray]


@dataclass(frozen=True)
class _Sharding:
    """Trees come in batches of ``batch_trees``, and each batch has ``shards`` shards of its own."""

    trees: int
    batch_trees: int
    shards: int

    def shard_of(self, tree, node):
        """Works on columns and on arrays alike."""
        first = tree - tree % self.batch_trees
        return first * self.shards + (tree * 1_000_003 + node - TRUNK) % self.shards

    def batch_starts(self) -> range:
        return range(0, self.trees, self.batch_trees)

    def visit_all(self, packed: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        places = np.arange(packed.shape[1], dtype=np.int32)
        for first in self.batch_starts():
            yield from (
                (first * self.shards + shard, places) for shard in range(self.shards)
            )

    def visit_reached(
        self, binning: Binning, trunks: Broadcast, packed: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        bins = binning.unpack(packed)
        rows = packed.shape[1]
        visits = []
        for tree, data in trunks.value.items():
            trunk = np.frombuffer(data, NODE_DTYPE)
            piece = np.where(trunk["slot"] == WAITING, np.arange(len(trunk)), TRUNK)
            visits.append(
                self.shard_of(tree, piece)[route(trunk, bins)] * rows + np.arange(rows)
            )
        visits = np.sort(np.concatenate(visits))
        shard, places = np.divmod(visits[np.diff(visits, prepend=-1) > 0], rows)
        starts = np.flatnonzero(np.diff(shard, prepend=-1))
        return zip(
            shard[starts].tolist(), np.split(places.astype(np.int32), starts[1:])
        )


@dataclass(frozen=True, eq=False)
class StoredForest(Classifier):
    """The mean of ``trees`` trees whose ``pieces`` test bins, not encoded values."""

    binning: Binning
    trees: int
    pieces: DataFrame
    gives_log_odds = False

    def slots(self) -> list[int]:
        return list(range(len(self.binning.bins)))

    def gains(self, width: int) -> np.ndarray:
        """The improvement credited to the splits on each of ``width`` features."""

        def piece_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pieces = (np.frombuffer(data, NODE_DTYPE) for (data,) in records(batches))
            yield pa.record_batch(
                {"slot": np.arange(width), "gain": sum_gains_by_slot(pieces, width)}
            )

        by_task = map_batches(
            self.pieces.select("piece"), piece_gains, "slot long, gain double"
        )
        one_per_slot = by_task.groupBy("slot").sum("gain").toArrow().sort_by("slot")
        return one_per_slot["sum(gain)"].to_numpy()

    def outputs(
        self,
        rows: DataFrame,
        encode: Encoder,
        finish: OutputBuilder,
        schema: StructType | str,
    ) -> DataFrame:
        """Score blocks of rows. A row visits only the shards with a piece that it reaches."""
        blocks = self._blocks(rows, encode)
        routes = (
            partial(self._sharding.visit_reached, self.binning, own)
            for own in self._trunks
        )
        visits = reduce(
            DataFrame.union, (_route_to_shards(blocks, own) for own in routes)
        )
        return self._mean(blocks, visits, sum_of_leaves, finish, schema)

    def mean_over_trees(
        self,
        rows: DataFrame,
        encode: Encoder,
        term: Term,
        finish: OutputBuilder,
        schema: StructType,
    ) -> DataFrame:
        """Like :meth:`outputs` for any ``term`` of trees and bins. Every row visits every shard."""
        blocks = self._blocks(rows, encode)
        visits = _route_to_shards(blocks, self._sharding.visit_all)
        return self._mean(blocks, visits, term, finish, schema)

    def swapped_outputs(
        self,
        pairs: DataFrame,
        pair_count: int,
        encode: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
        swaps: Sequence[Sequence[int]],
        finish: Callable[[np.ndarray, Iterator[np.ndarray]], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Score rows as they are, then with each of the ``swaps`` of slots taken from a donor.

        ``encode`` yields evenly spread numbers and any tags of some rows, their matrix and that of
        their donors. ``finish`` gets the tags and the outputs of one task's rows. A row is
        shuffled once, and its task reads one piece after the other.
        """
        binning, trees = self.binning, self.trees
        pair_bytes = 2 * len(binning.bins) + 12 * (len(swaps) + 1)
        tasks = task_count_for_size(
            pairs.sparkSession, pair_count * pair_bytes, SWEEP_BYTES
        )

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for numbers, tags, own, donated in encode(batches):
                arrays = tags, binning.pack(own), binning.pack(donated)
                targets, shares = zip(*rows_by_node(numbers % tasks))
                payloads = [
                    to_payload([a.take(rows, -1) for a in arrays]) for rows in shares
                ]
                yield pa.record_batch(
                    {"task": pa.array(targets, pa.int32()), "payload": payloads}
                )

        def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            walk = None
            for is_piece, rows in groupby(records(batches), itemgetter(0)):
                contents = (from_payload(payload) for _, payload in rows)
                if not is_piece:
                    tags, own, donated = map(np.hstack, zip(*contents))
                    walk = FeatureSwapEvaluator(
                        swaps, binning.unpack(own), binning.unpack(donated)
                    )
                elif walk:
                    for piece in contents:
                        walk.add(piece)
            if walk:
                yield finish(
                    tags, (total * _QUANTIZATION_STEP / trees for total in walk.sums())
                )

        dealt = map_batches(pairs, deal, "task int, payload binary")
        copies = map_batches(
            self.pieces.select("piece"), _compact_subtrees, "payload binary"
        ).select(
            F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("task"), "payload"
        )
        arrivals = (
            dealt.withColumn("is_piece", F.lit(False))
            .union(copies.withColumn("is_piece", F.lit(True)))
            .repartitionById(tasks, "task")
            .sortWithinPartitions("is_piece")
        )
        return map_batches(arrivals.select("is_piece", "payload"), sweep, schema)

    @cached_property
    def _sharding(self) -> _Sharding:
        largest_trunk = F.max(F.when(F.col("node") == TRUNK, F.col("nodes")))
        nodes, trunk_nodes = self.pieces.agg(F.sum("nodes"), largest_trunk).first()
        batch_trees = min(max(1, BATCH_NODES // trunk_nodes), self.trees)
        shards = math.ceil(nodes * batch_trees / self.trees / SHARD_NODES)
        cores = self.pieces.sparkSession.sparkContext.defaultParallelism
        return _Sharding(self.trees, batch_trees, max(shards, min(cores, MIN_SHARDS)))

    @cached_property
    def _trunks(self) -> list[Broadcast]:
        step, batches = self._sharding.batch_trees, []
        for first in self._sharding.batch_starts():
            wanted = (F.col("node") == TRUNK) & F.col("tree").between(
                first, first + step - 1
            )
            trunks = dict(self.pieces.filter(wanted).select("tree", "piece").collect())
            batches.append(self.pieces.sparkSession.sparkContext.broadcast(trunks))
        return batches

    def _blocks(self, rows: DataFrame, encode: Encoder) -> DataFrame:
        """Numbered blocks of packed bins, stored so that a retry cannot number them anew."""
        binning = self.binning

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first = TaskContext.get().partitionId() << 32
            for block, (context, matrix) in enumerate(encode(batches), first):
                payloads = [to_payload(binning.pack(matrix))], [to_payload(context)]
                yield pa.record_batch(
                    [[block], *payloads], ["block", "packed", "context"]
                )

        return checkpoint(
            map_batches(rows, pack, "block long, packed binary, context binary")
        )

    def _mean(
        self,
        blocks: DataFrame,
        visits: DataFrame,
        term: Term,
        finish: OutputBuilder,
        schema: StructType | str,
    ) -> DataFrame:
        shard = self._sharding.shard_of(F.col("tree"), F.col("node")).alias("shard")
        meetings = cogroup_with_shards(
            visits,
            self.pieces.select(shard, "piece"),
            "visitor",
            F.col("rows"),
            ROWS_PER_TASK,
        )
        binning, trees = self.binning, self.trees

        def serve(visitors: pa.Table, pieces: pa.Table) -> pa.Table:
            if not len(pieces):
                return pa.table(
                    {"visitor": visitors["visitor"], "sums": visitors["payload"]}
                )[:0]
            places, packed = zip(*map(from_payload, visitors["payload"].to_pylist()))
            bins, total = binning.unpack(np.hstack(packed)), 0
            for piece in pieces["piece"].to_pylist():
                total += np.rint(
                    term([np.frombuffer(piece, NODE_DTYPE)], bins) / _QUANTIZATION_STEP
                )
            sums = np.split(
                total, np.cumsum([len(own) for own in places[:-1]], dtype=int), axis=-1
            )
            payloads = [to_payload(answer) for answer in zip(places, sums)]
            return pa.table({"visitor": visitors["visitor"], "sums": payloads})

        def add_up(block: pa.Table, answers: pa.Table) -> pa.Table:
            total = None
            for places, sums in map(from_payload, answers["sums"].to_pylist()):
                if total is None:
                    rows = from_payload(block["packed"][0].as_py()).shape[1]
                    total = np.zeros((*sums.shape[:-1], rows))
                total[..., places] += sums
            context = from_payload(block["context"][0].as_py())
            return pa.table(finish(context, total * _QUANTIZATION_STEP / trees))

        answers = meetings.applyInArrow(serve, "visitor long, sums binary").groupBy(
            "visitor"
        )
        return blocks.groupBy("block").cogroup(answers).applyInArrow(add_up, schema)


def _compact_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces that can add to a score, with their values in steps of the grid."""
    for (data,) in records(batches):
        piece = np.frombuffer(data, NODE_DTYPE)
        bare = piece[list(_COMPACT_NODE_DTYPE.names)].astype(_COMPACT_NODE_DTYPE)
        bare["value"] = np.where(
            piece["slot"] < 0, np.rint(piece["value"] / _QUANTIZATION_STEP), 0
        )
        if bare["value"].any():
            yield pa.record_batch({"payload": [to_payload(bare)]})


def _route_to_shards(
    blocks: DataFrame, shards_for: Callable[[np.ndarray], Iterator[tuple]]
) -> DataFrame:
    """For each block and shard, the places and bins of the rows that go there."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, payload in records(batches):
            packed = from_payload(payload)
            for shard, places in shards_for(packed):
                visit = (
                    [shard],
                    [block],
                    [len(places)],
                    [to_payload((places, packed[:, places]))],
                )
                yield pa.record_batch(
                    list(visit), ["shard", "visitor", "rows", "payload"]
                )

    schema = "shard long, visitor long, rows long, payload binary"
    return map_batches(blocks.select("block", "packed"), send, schema)
