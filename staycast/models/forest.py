"""Train class-balanced Gini trees: decision trees, random forests and extra trees.

Trees for all forests and training sets are trained together in bounded batches, one level per
Spark job. Executors build class histograms for every open node. The histograms are shuffled by
tree, and each tree's splits are selected on the reduce side.

Trees without a depth limit end in leaves of a few rows, where histogram entries outnumber rows.
These trees grow level-wise until a node is small enough to shuffle its rows to a single task, which
finishes the subtree (as in Panda et al., 2009). The switchover point does not affect the tree.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.models.blocks import Block, Blocks, from_payload, records, to_payload
from staycast.models.classifiers import Classifier, TreeEnsemble
from staycast.models.growing import Forest, Grower
from staycast.models.node_rows import select_open_node_rows
from staycast.models.stored_forest import (
    BATCH_NODES,
    SUBTREE_SCHEMA,
    TRUNK,
    StoredForest,
)
from staycast.models.training import TrainingSets, register_trainer
from staycast.models.trees import (
    OPEN,
    WAITING,
    path_to,
    route,
    rows_by_node,
    with_ancestor_path,
)
from staycast.operators.sizing import local_table, task_count
from staycast.session import map_batches
from staycast.sources.files import stage_table

TASK_ROWS = 10_000
# Maximum number of rows in a subtree that is grown by a single task.
BRANCH_ROWS = 1 << 20
# A forest is held in memory if its hyperparameters guarantee at most this many nodes.
BOUNDED_NODES = 2_500_000

ActiveTrees = dict[int, tuple[Grower, np.ndarray]]


@register_trainer(Forest)
def fit_forests(
    learners: Sequence[Forest], data: TrainingSets
) -> list[list[Classifier]]:
    """Fit every forest on every training set."""
    growers, tree_ids_by_forest = [], {}
    for learner in learners:
        for index, (summary, binning) in enumerate(zip(data.summaries, data.binnings)):
            weights = summary.class_weights(balanced=True)
            tree_ids_by_forest[learner, index] = range(
                len(growers), len(growers) + learner.trees
            )
            growers += [
                Grower(learner, index, n, binning, weights)
                for n in range(learner.trees)
            ]

    in_memory, subtree_dfs = {}, []
    with data.binned_blocks(TASK_ROWS, with_keys=True) as blocks:
        for batch in _batch_trees(
            growers, max(summary.rows for summary in data.summaries)
        ):
            grown = _grow_by_level(blocks, batch)
            trunks = {
                key: item
                for key, item in grown.items()
                if not _is_bounded(item[0].learner)
            }
            in_memory |= {
                key: tree for key, (_, tree) in grown.items() if key not in trunks
            }
            if trunks:
                subtree_dfs.append(_finish_and_store(blocks, trunks))

    def build_classifier(ids: range) -> Classifier:
        binning = growers[ids[0]].binning
        if ids[0] in in_memory:
            trees = [binning.with_real_borders(in_memory[tree_id]) for tree_id in ids]
            return TreeEnsemble(trees, scale=1 / len(trees), gives_log_odds=False)
        df = reduce(DataFrame.union, subtree_dfs).filter(
            F.col("tree").between(ids[0], ids[-1])
        )
        return StoredForest(
            binning, len(ids), df.withColumn("tree", F.col("tree") - ids[0])
        )

    set_indices = range(len(data.sets))
    return [
        [build_classifier(tree_ids_by_forest[learner, i]) for i in set_indices]
        for learner in learners
    ]


def _is_bounded(learner: Forest) -> bool:
    return (
        learner.depth is not None
        and learner.trees * 2 ** (learner.depth + 1) <= BOUNDED_NODES
    )


def _batch_trees(growers: Sequence[Grower], num_rows: int) -> Iterator[ActiveTrees]:
    """Yield tree roots in batches sized to grow about ``BATCH_NODES`` nodes level-wise."""
    batch, num_nodes = {}, 0
    for key, grower in enumerate(growers):
        learner = grower.learner
        size = (
            2 ** (learner.depth + 1)
            if _is_bounded(learner)
            else 3 + 16 * (num_rows // BRANCH_ROWS)
        )
        if batch and num_nodes + size > BATCH_NODES:
            yield batch
            batch, num_nodes = {}, 0
        batch[key], num_nodes = (grower, grower.root()), num_nodes + size
    yield batch


def _grow_by_level(blocks: Blocks, growing: ActiveTrees) -> ActiveTrees:
    level = 0
    while active := {
        key: item for key, item in growing.items() if OPEN in item[1]["slot"]
    }:
        level += 1
        histogram_size = max(
            2 * len(tree) * grower.binning.bins.sum()
            for grower, tree in active.values()
        )
        add_level = partial(_add_level, active, level, BRANCH_ROWS)
        grown = blocks.sum_then(
            partial(_block_counts, active), int(histogram_size), add_level
        )
        growing = growing | {
            key: (growing[key][0], tree) for key, tree in grown.items()
        }
    return growing


def _route_samples(
    growing: ActiveTrees, training_set: int, block: Block
) -> Iterator[tuple]:
    """Yield (key, sampled rows, sample kinds, node ids) for each tree that trains on the block."""
    bins = None
    for key, (grower, tree) in growing.items():
        if grower.training_set == training_set:
            bins = grower.binning.unpack(block["packed"]) if bins is None else bins
            rows, kinds = grower.sample(block["keys"], block["labels"])
            yield key, rows, kinds, route(tree, bins).take(rows)


def _block_counts(
    growing: ActiveTrees, training_set: int, block: Block
) -> Iterator[tuple]:
    for key, *sample in _route_samples(growing, training_set, block):
        grower, tree = growing[key]
        slots, _ = grower.candidates(tree)
        yield key, grower.count(
            slots, select_open_node_rows(grower.binning, tree, block["packed"], *sample)
        )


def _add_level(
    growing: ActiveTrees, level: int, branch_rows: int, key: int, counts: np.ndarray
) -> np.ndarray:
    grower, tree = growing[key]
    grown, row_counts = grower.split(tree, level, counts, *grower.candidates(tree))
    if not _is_bounded(grower.learner):
        child_states = grown["slot"][len(tree) :]
        child_states[(child_states == OPEN) & (row_counts <= branch_rows)] = WAITING
    return grown


def _finish_and_store(blocks: Blocks, trunks: ActiveTrees) -> DataFrame:
    """Grow the subtree under each ``WAITING`` node, then stage all trunks and subtrees."""

    def emit_node_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for training_set, payload in records(batches):
            block = from_payload(payload)
            for key, rows, kinds, node_ids in _route_samples(
                trunks, training_set, block
            ):
                samples = np.vstack([block["packed"].take(rows, axis=1), kinds])
                node_records = [
                    {
                        "tree": key,
                        "node": node,
                        "payload": to_payload(samples.take(idx, axis=1)),
                    }
                    for node, idx in rows_by_node(node_ids)
                    if trunks[key][1]["slot"][node] == WAITING
                ]
                if node_records:
                    yield pa.RecordBatch.from_pylist(node_records)

    def grow_subtree(key, group):
        tree_id, node = (scalar.as_py() for scalar in key)
        grower, trunk = trunks[tree_id]
        samples = np.hstack(
            [from_payload(payload.as_py()) for payload in group["payload"]]
        )
        level = len(path_to(trunk, node)) - 1
        branch = grower.grow_branch(
            trunk["border"][node], level, samples[:-1], samples[-1]
        )
        subtree = with_ancestor_path(trunk, node, branch)
        return pa.table(
            {
                "tree": [tree_id],
                "node": [node],
                "nodes": [len(subtree)],
                "piece": [subtree.tobytes()],
            }
        )

    spark = blocks.table.sparkSession
    trunk_records = []
    subtrees_df = (
        map_batches(
            blocks.table, emit_node_rows, "tree long, node long, payload binary"
        )
        .repartition(task_count(spark), "tree", "node")
        .groupBy("tree", "node")
        .applyInArrow(grow_subtree, SUBTREE_SCHEMA)
    )
    for tree_id, (_, trunk) in trunks.items():
        stored_trunk = trunk.copy()
        stored_trunk["value"][stored_trunk["slot"] == WAITING] = 0
        trunk_records.append(
            (tree_id, TRUNK, len(stored_trunk), stored_trunk.tobytes())
        )
    return stage_table(
        subtrees_df.union(local_table(spark, trunk_records, SUBTREE_SCHEMA)), "forest"
    )
