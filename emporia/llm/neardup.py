"""Groups of near-duplicate documents by word-shingle similarity.

One-permutation MinHash signatures are cut into bands; texts that share a band
fall in one bucket.  Each bucket adds one star of edges (every member to its
smallest one), so a bucket of n texts costs n edges and not n squared.  The
stars' components hold every pair that may be linked; inside them links are
confirmed on the texts' full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm import minhash
from emporia.llm.components import SALTS, connected_components
from emporia.llm.shingles import chunks, shingle_sets
from emporia.streaming.work import checkpoint_root

BANDS = 48
LOST = 1e-8  # accepted chance that a pair just at the threshold shares no band
TASK_CHARS = 8_000_000
CENTRES = 8  # texts of a large component that all its others are compared with first


def rows_per_band(threshold: float, bands: int = BANDS) -> int:
    """The longest bands that a pair at the threshold misses with a chance of at most ``LOST``."""
    rows = 1
    while (1 - threshold ** (rows + 1)) ** bands <= LOST:
        rows += 1
    return rows


def _describe(words: int, rows: int, smallest: int):
    """Set size, set hash and band keys of each text; sets too small for a link get no keys."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for start, end in chunks(texts):
                sizes, hashes, keys = [], [], []
                for s in shingle_sets(texts[start:end], words):
                    sizes.append(len(s))
                    spread = minhash.mix(s + np.uint64(len(s)))
                    hashes.append(np.array([s.sum(), spread.sum()], np.uint64).tobytes() if len(s) else None)
                    if len(s) < smallest:
                        keys.append([])
                        continue
                    bands = minhash.signature(s, BANDS * rows).reshape(BANDS, rows)
                    key = np.arange(BANDS, dtype=np.uint64)
                    for j in range(rows):
                        key = minhash.mix(key + bands[:, j])
                    keys.append(key.view(np.int64))
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[start:end], "n_chars": [len(t) for t in texts[start:end]],
                                    "n_shingles": sizes, "set_hash": hashes, "keys": keys})

    return run


def linked_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that span the same components as all pairs with ``100 * shared >= percent * union``.

    A text that shares too few of its shingles with all others together has no
    link and leaves first.  One central text is compared with all; after that
    only texts outside the largest component are, which still tests every pair
    that could join two components.
    """
    sizes = np.array([len(s) for s in sets])
    parent = np.arange(len(sets))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(owner, weights=counts[codes] > 1, minlength=len(sets)).astype(np.int64)
    # A partner has at least percent/100 of the size; with union = a + b - shared the
    # condition reads (100 + percent) * shared >= percent * (a + b).
    ordered = np.sort(sizes)
    least = ordered[np.searchsorted(ordered * 100, sizes * percent)]
    alive = (100 + percent) * shared >= percent * (sizes + least)
    keep = alive[owner] & (counts[codes] > 1)
    owner, codes = owner[keep], codes[keep]
    order = np.argsort(codes, kind="stable")
    posting = owner[order]
    begins = np.searchsorted(codes[order], np.arange(len(counts) + 1))
    spans = np.searchsorted(owner, np.arange(len(sets) + 1))

    links = []

    def compare(i: int) -> None:
        own = codes[spans[i]:spans[i + 1]]
        lengths = begins[own + 1] - begins[own]
        at = np.repeat(begins[own] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
        both = np.bincount(posting[at], minlength=len(sets))
        hits = np.flatnonzero((both > 0) & ((100 + percent) * both >= percent * (sizes + sizes[i])))
        for j in hits.tolist():
            a, b = root(i), root(j)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((i, j))

    living = np.flatnonzero(alive)
    if len(living):
        compare(int(living[np.argmax(shared[living] / sizes[living])]))
        roots = np.array([root(i) for i in living.tolist()])
        largest = np.bincount(roots).argmax()
        for i in living[roots != largest].tolist():
            compare(i)
    return links


def smallest_reachable(n: int, links: list[tuple[int, int]]) -> list[int]:
    """The smallest of the numbers below ``n`` that each one reaches over links."""
    parent = list(range(n))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, j in links:
        i, j = root(i), root(j)
        parent[max(i, j)] = min(i, j)
    return [root(i) for i in range(n)]


def _confirm(words: int, percent: int):
    """Links every text of one bin to the first text of its group: the smallest centre or else the smallest text."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["centre", "doc_id"], ascending=[False, True])
        ids, texts = group["doc_id"].to_numpy(), group["text"].tolist()
        sets = [s for start, end in chunks(texts) for s in shingle_sets(texts[start:end], words)]
        repeated = np.flatnonzero(ids[1:] == ids[:-1]).tolist()
        first = ids[smallest_reachable(len(ids), linked_pairs(sets, percent) + [(i, i + 1) for i in repeated])]
        linked = first != ids
        return pd.DataFrame({"part": group["part"].to_numpy()[linked], "a": ids[linked], "b": first[linked]})

    return run


def _bins(texts: DataFrame, bins: int) -> DataFrame:
    """Deals (doc_id, component, n_chars, blocks) to tasks; components of one block share ``bins`` bins.

    A component that is larger than a bin is cut into blocks.
    """
    one = F.col("blocks") <= 1
    return texts.select(
        "doc_id", F.when(~one, F.col("component")).alias("part"),
        F.when(one, F.pmod(F.xxhash64("component"), F.lit(bins))).otherwise(_block("blocks")).alias("i"),
        F.lit(0).cast("long").alias("j"), F.lit(False).alias("centre"))


def _with_centres(bins: DataFrame, large: DataFrame) -> DataFrame:
    """Adds some texts of each large component, the centres, to all its blocks: near copies of a centre are thereby joined."""
    centres = large.groupBy("component", F.pmod(F.xxhash64("doc_id", F.lit("centre")), F.lit(CENTRES))).agg(
        F.min("doc_id").alias("doc_id"), F.first("blocks").alias("blocks"))
    everywhere = centres.select("doc_id", F.col("component").alias("part"), _each("blocks").alias("i"),
                                F.lit(0).cast("long").alias("j"), F.lit(True).alias("centre"))
    return bins.union(everywhere).groupBy("doc_id", "part", "i", "j").agg(F.max("centre").alias("centre"))


def _block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(blocks))


def _each(blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))


def _bins_of_the_rest(large: DataFrame, links: DataFrame, task_chars: int) -> DataFrame:
    """Bins in which texts outside the largest group of their component meet all its other texts.

    ``links`` has the first text ``b`` of the group in which a text ``a`` was
    found.  Two texts of the largest group need no comparison, so a component of
    near copies costs a few more passes over its texts, and not one for each block.
    """
    groups = links.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("found"))
    grouped = large.join(groups, "doc_id", "left").withColumn("found", F.coalesce("found", "doc_id"))
    counts = grouped.groupBy("component", "found").agg(F.count("*").alias("n"))
    # One row for each component of more than task_chars characters, so few.
    largest = F.broadcast(counts.groupBy("component").agg(F.max_by("found", F.struct("n", "found")).alias("largest")))
    rest = grouped.join(largest, "component").where("found <> largest").select("doc_id", "component", "n_chars", "blocks").checkpoint()
    cuts = F.broadcast(rest.groupBy("component").agg(F.ceil(F.sum("n_chars") / task_chars).alias("cuts")))
    cut = rest.join(cuts, "component").withColumn("i", _block("cuts")).select(
        "doc_id", F.col("component").alias("part"), "i", _each("blocks").alias("j"))
    others = large.join(cuts, "component").withColumn("j", _block("blocks")).select(
        "doc_id", F.col("component").alias("part"), _each("cuts").alias("i"), "j")
    return cut.union(others).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, task_chars: int = TASK_CHARS) -> DataFrame:
    """Component of each document under "at least ``percent`` % of the shingles are shared".

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    doc_id, n_shingles (distinct shingles of ``words`` words, a shorter text
    being one shingle), component_id (smallest doc_id reachable over links)
    and kept (whether the document is that one).  Texts without words, null
    texts included, link with nothing; neither do rows without a doc_id, whose
    component_id is null and which are kept.  A repeated row gets its result
    each time.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    smallest = math.ceil(percent / (100 - percent)) if percent < 100 else 1 << 62
    described = docs.mapInPandas(
        _describe(words, rows_per_band(percent / 100), smallest),
        "doc_id long, n_chars long, n_shingles long, set_hash binary, keys array<long>").checkpoint()

    # Equal sets count once from here on; only their smallest document is compared.
    sets = described.where("set_hash is not null and doc_id is not null").groupBy("set_hash").agg(
        F.min("doc_id").alias("first_id"), F.first("keys").alias("keys"))
    members = sets.where("size(keys) > 0").select("first_id", F.explode("keys").alias("key"))
    stars = members.groupBy("key").agg(F.min("first_id").alias("centre"), F.count("*").alias("n")).where("n > 1")
    edges = members.join(stars, "key").where("first_id <> centre").select("first_id", "centre")
    rough = connected_components(edges)

    texts = described.join(rough.withColumnRenamed("node", "doc_id"), "doc_id").groupBy("doc_id", "component").agg(
        F.sum("n_chars").alias("n_chars")).checkpoint()
    sizes = texts.groupBy("component").agg(F.sum("n_chars").alias("chars")).checkpoint()
    total, longest = sizes.agg(F.coalesce(F.sum("chars"), F.lit(0)), F.coalesce(F.max("chars"), F.lit(0))).first()
    # At most total / task_chars rows.
    blocks = F.broadcast(sizes.where(F.col("chars") > task_chars).select("component", F.ceil(F.col("chars") / task_chars).alias("blocks")))
    texts = texts.join(blocks, "component", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))

    def confirmed(bins: DataFrame) -> DataFrame:
        return docs.join(bins, "doc_id").groupBy("part", "i", "j").applyInPandas(_confirm(words, percent), "part long, a long, b long")

    bins = _bins(texts, math.ceil(total / task_chars) or 1)
    if longest <= task_chars:
        joined = confirmed(bins).select(F.col("a").alias("first_id"), F.col("b").alias("component"))
    else:
        large = texts.where("blocks > 1")
        found = confirmed(_with_centres(bins, large)).checkpoint()
        links = found.where("part is not null").select("a", "b")
        rest = confirmed(_bins_of_the_rest(large, links, task_chars).withColumn("centre", F.lit(False)))
        joined = connected_components(links.union(rest.select("a", "b"))).union(found.where("part is null").select("a", "b")).toDF(
            "first_id", "component")

    # A set that very many documents share is met by them in up to SALTS tasks.
    rows = described.select("doc_id", "n_shingles", "set_hash", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"))
    shared = rows.where("set_hash is not null and doc_id is not null").groupBy("set_hash").agg(
        F.min("doc_id").alias("first_id"), F.collect_set("salt").alias("salts"))
    shared = shared.join(joined, "first_id", "left").select("set_hash", "first_id", "component", F.explode("salts").alias("salt"))
    result = rows.join(shared, ["set_hash", "salt"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
