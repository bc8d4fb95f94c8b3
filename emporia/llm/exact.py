"""Exact de-duplication with a sharded index of live text digests.

The index is a table with one row per live text: its digest, how many
documents hold it and which of them stays.  Batches of additions and removals
are applied shard by shard, each shard through a cuckoo filter, so most new
texts are told apart without touching the stored digests.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.cuckoo import DigestStore
from emporia.streaming.work import checkpoint_root

SHARD_DIGESTS = 200_000
INDEX_SCHEMA = "digest binary, keep_id bigint, keep_row bigint, group_size bigint"
NO_ID = -(1 << 63)  # stands for a missing doc_id, so such a document stays last


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in UTF-8, as lowercase hex; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def _records(rows: pd.DataFrame):
    return zip(rows["digest"], zip(rows["keep_id"].tolist(), rows["keep_row"].tolist()), rows["group_size"].tolist())


def _apply(stored: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """One shard's new state: removals (of group_size 0) first, then additions."""
    store = DigestStore(len(stored) + 1024)
    for digest, keep, n in _records(stored):
        store.put(digest, (keep, n))
    removed = changes["group_size"] == 0
    for digest in changes.loc[removed, "digest"]:
        store.remove(digest)
    for digest, keep, n in _records(changes[~removed]):
        live = store.get(digest)
        store.put(digest, (max(live[0], keep), live[1] + n) if live else (keep, n))
    rows = [(digest, *keep, n) for digest, (keep, n) in store.items()]
    return pd.DataFrame(rows, columns=["digest", "keep_id", "keep_row", "group_size"])


def update_index(index: DataFrame | None, added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """The index after taking out the texts of ``removed`` and then adding those of ``added``.

    ``added`` has columns digest (binary), doc_id and row (a number that tells
    equal ids apart); ``removed`` has digest.  Digests that are removed without
    being stored change nothing.  ``index`` is an earlier result or None.
    """
    changes = []
    if added is not None:
        # Copies are counted per salt first: a text that a third of all rows share
        # reaches its shard as a few rows.
        keep = F.max(F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "row"))
        partial = added.groupBy("digest", F.pmod(F.xxhash64("doc_id", "row"), F.lit(64)).alias("salt")).agg(
            keep.alias("keep"), F.count("*").alias("group_size"))
        changes.append(partial.select("digest", "keep.doc_id", "keep.row", "group_size"))
    if removed is not None:
        changes.append(removed.select("digest", *[F.lit(0).cast("long") for _ in range(3)]).distinct())
    changed = changes[0] if len(changes) == 1 else changes[0].union(changes[1])
    changed = changed.toDF("digest", "keep_id", "keep_row", "group_size").checkpoint()
    if index is None:
        index = changed.sparkSession.createDataFrame([], INDEX_SCHEMA)
    shards = 1 + (changed.count() + index.count()) // SHARD_DIGESTS
    shards = max(shards, int(changed.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shard = F.pmod(F.xxhash64("digest"), F.lit(shards))
    return index.groupBy(shard.alias("s")).cogroup(changed.groupBy(shard.alias("s"))).applyInPandas(_apply, INDEX_SCHEMA)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which documents hold the same text, and which one of them stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts are
    the same when they are identical; null counts as empty.  Returns one row per
    input row: doc_id, keep_id (largest doc_id with that text), group_size, kept
    and text_sha256.  Exactly one row of each text is kept, also among repeated
    rows and rows without a doc_id.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), text_digest(F.col("text")).alias("text_sha256"),
                       F.monotonically_increasing_id().alias("row")).checkpoint()
    rows = rows.withColumn("digest", F.unhex("text_sha256"))
    index = update_index(None, added=rows.select("digest", "doc_id", "row"))
    return rows.join(index, "digest").select(
        "doc_id", F.nullif("keep_id", F.lit(NO_ID)).alias("keep_id"), "group_size",
        (F.col("keep_row") == F.col("row")).alias("kept"), "text_sha256")
