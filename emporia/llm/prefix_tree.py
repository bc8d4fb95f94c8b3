"""Openings that conversations share, as a tree, and how many words a store of shared openings saves.

Each distinct sequence of first turns is a node.  Totals over subtrees are
found by time-forward processing: whole conversations are dealt to shards, each
shard sorts the nodes on its conversations' paths from the deepest level up and
passes totals to parents through a priority queue that spills to disk.  A node's
own figures count in the shard of its smallest conversation only, so adding up
what the shards report for a node gives its total over all shards.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
from collections.abc import Iterator
from tempfile import TemporaryFile

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.streaming.work import checkpoint_root

QUEUE_MESSAGES = 500_000
IDS_IN_A_BLOCK = 4096
BUSY_PARENT = 10_000
NODE = ["a", "b"]  # the two halves of a node's 128-bit key; the root has two zeros


class SpillingQueue:
    """A priority queue of tuples; beyond ``in_memory`` of them, sorted runs wait in temporary files."""

    def __init__(self, in_memory: int = QUEUE_MESSAGES):
        self.in_memory, self.heap, self.runs, self.n_runs = in_memory, [], [], 0

    def push(self, message: tuple) -> None:
        heapq.heappush(self.heap, message)
        if len(self.heap) > self.in_memory:
            file = TemporaryFile()
            for message in sorted(self.heap):
                pickle.dump(message, file)
            pickle.dump(None, file)
            file.seek(0)
            self.heap, self.n_runs = [], self.n_runs + 1
            self._advance(self.n_runs, file)

    def _advance(self, number: int, file) -> None:
        if message := pickle.load(file):
            heapq.heappush(self.runs, (message, number, file))
        else:
            file.close()

    def pop(self, key: tuple) -> Iterator[tuple]:
        """Takes out all messages that begin with ``key``, which no message is smaller than."""
        n = len(key)
        while self.heap and self.heap[0][:n] == key:
            yield heapq.heappop(self.heap)
        while self.runs and self.runs[0][0][:n] == key:
            message, number, file = heapq.heappop(self.runs)
            self._advance(number, file)
            yield message


def _pass_up(in_memory: int):
    """Totals of one shard's nodes from rows sorted by falling depth, then node."""
    names = ["a", "b", "n_children", "n_leaves", "saved_tokens"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queue, out, node, parent, own = SpillingQueue(in_memory), [], None, None, [0, 0, 0]

        def finish() -> None:
            children, (leaves, saved, here) = 0, own
            for *_, n, s, child in queue.pop(node):
                leaves, saved, children = leaves + n, saved + s, children + child
            out.append((node[1], node[2], children, leaves, saved))
            if node[0]:
                queue.push((node[0] + 1, *parent, leaves, saved, here))

        for batch in batches:
            for depth, a, b, up_a, up_b, leaf, saved, owned in zip(*(batch[c].tolist() for c in batch)):
                if (-depth, a, b) != node:
                    if node:
                        finish()
                    node, parent, own = (-depth, a, b), (up_a, up_b), [0, 0, 0]
                if owned:
                    own = [leaf, saved, 1]
            yield pd.DataFrame(out, columns=names)
            out = []
        if node:
            finish()
            yield pd.DataFrame(out, columns=names)

    return run


def _hash_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's comma-joined ids, whose blocks arrive in order."""
    node, digest = None, None
    for batch in batches:
        out = []
        for a, b, ids in zip(batch["a"].tolist(), batch["b"].tolist(), batch["ids"]):
            if (a, b) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                out.append((*node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(ids.encode())
        yield pd.DataFrame(out, columns=["a", "b", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["a", "b", "ends_sha256"])


def _steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for each conversation and node on its path: depth, the node's and its parent's key, words, and whether it ends there."""
    path = Window.partitionBy("conv_id")
    ordered = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = ordered.withColumn("depth", F.row_number().over(path.orderBy(F.asc_nulls_first("turn"), "role", "text")))
    # A prefix is the set of its numbered turns, so its key is the exclusive or of their hashes.
    hashed = ordered.select("conv_id", "depth", F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
                            F.xxhash64("depth", "role", "text").alias("ta"), F.xxhash64("text", "role", "depth").alias("tb"))
    down = path.orderBy("depth")
    steps = hashed.withColumns({"a": F.bit_xor("ta").over(down), "b": F.bit_xor("tb").over(down), "last": F.lead("depth").over(down).isNull()})
    steps = steps.select("conv_id", "depth", *NODE, F.col("a").bitwiseXOR(F.col("ta")).alias("up_a"),
                         F.col("b").bitwiseXOR(F.col("tb")).alias("up_b"), "words", "last")
    known = steps.where("depth = 1").select("conv_id", F.lit(False).alias("last"))
    if conversations is not None:
        known = known.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(True)))
    zero = F.lit(0).cast("long")
    roots = known.groupBy("conv_id").agg(F.bool_and("last").alias("last")).select(
        "conv_id", F.lit(0).alias("depth"), *[zero.alias(c) for c in (*NODE, "up_a", "up_b", "words")], "last")
    return steps.unionByName(roots)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, in_memory: int = QUEUE_MESSAGES) -> DataFrame:
    """The tree of openings that conversations share: one row for each distinct sequence of first turns.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns
    are ordered by turn (null first), then role and text; null roles and texts
    count as empty, rows without a conv_id are left out.  ``conversations``
    (conv_id) adds conversations that have no turns.  Returns conv_id (the
    smallest that starts with the sequence), depth, parent_conv_id (null for the
    root), n_convs, n_children, n_leaves (childless nodes below it or itself),
    saved_tokens (over the node and all below it, the words of its last turn for
    each conversation but one) and ends_sha256 (of the ascending, comma-joined
    ids of conversations that end there).  Without conversations there is no row.
    """
    checkpoint_root(turns.sparkSession)
    steps = _steps(turns, conversations).checkpoint()
    nodes = steps.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("up_a").alias("up_a"), F.first("up_b").alias("up_b"),
        F.count("*").alias("n_convs"), F.first("words").alias("words"), F.bool_and("last").alias("childless")).checkpoint()

    own = nodes.select("conv_id", "depth", F.col("childless").cast("long").alias("leaf"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), F.lit(True).alias("owned"))
    shards = steps.join(own, ["conv_id", "depth"], "left").repartition("conv_id").sortWithinPartitions(F.desc("depth"), *NODE)
    shards = shards.select(F.col("depth").cast("long"), *NODE, "up_a", "up_b", F.coalesce("leaf", F.lit(0)), F.coalesce("saved", F.lit(0)),
                           F.coalesce("owned", F.lit(False)))
    totals = shards.mapInPandas(_pass_up(in_memory), "a long, b long, n_children long, n_leaves long, saved_tokens long")
    totals = totals.groupBy(*NODE).agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])

    # Ids are joined in blocks first, so a sequence with very many conversations reaches its task as few rows.
    blocks = steps.where("last").groupBy(*NODE, F.floor(F.col("conv_id") / IDS_IN_A_BLOCK).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    ends = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").select(*NODE, "ids").mapInPandas(
        _hash_lists, "a long, b long, ends_sha256 string")
    tree = nodes.join(totals, NODE).join(ends, NODE, "left").checkpoint()

    # Parents with very many children are few and go to every task; the others meet their children in a shuffle.
    parents = tree.where("n_children > 0").select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("up_id"), "n_children")
    busy = parents.where(F.col("n_children") >= BUSY_PARENT).select("up_a", "up_b", F.col("up_id").alias("busy_id"))
    placed = tree.where("depth > 0").join(F.broadcast(busy), ["up_a", "up_b"], "left")
    rest = placed.where("busy_id is null").join(parents.where(F.col("n_children") < BUSY_PARENT).drop("n_children"), ["up_a", "up_b"])
    found = placed.where("busy_id is not null").withColumn("up_id", F.col("busy_id")).unionByName(rest)
    found = found.unionByName(tree.where("depth = 0").withColumns({c: F.lit(None).cast("long") for c in ("busy_id", "up_id")}))
    return found.select("conv_id", F.col("depth").cast("long"), F.col("up_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
                        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
