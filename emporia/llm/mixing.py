"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the expected number of times the mix takes it.
Among all rates that meet the token targets, entropy balancing picks those
closest to one copy each: ``exp`` of the summed multipliers of the document's
groups, up to a limit.  The multipliers solve a convex dual problem by Newton
steps whose sums Spark takes over the table; whole copies are then dealt so
that each group's total stays within about one small document of its target.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.streaming.work import checkpoint_root

MAX_COPIES = 3
WEIGHTS = (5, 2, 1)
BLOCK_DOCS = 5_000


def source_targets(sizes: list[int], weights: list[float], limit: float = MAX_COPIES) -> list[float]:
    """Shares the total of ``sizes`` by weight, no share above ``limit`` times its own size.

    What a limited source cannot take is shared among the others by weight.
    """
    targets = [0.0] * len(sizes)
    left, weight = float(sum(sizes)), float(sum(weights))
    for i in sorted(range(len(sizes)), key=lambda i: sizes[i] / weights[i]):
        targets[i] = min(limit * sizes[i], left * weights[i] / weight)
        left, weight = left - targets[i], weight - weights[i]
    return targets


def balance(cells: DataFrame, groups: list[str], targets: dict[str, dict], limit: float = MAX_COPIES,
            steps: int = 100, tolerance: float = 1e-9) -> dict[str, dict]:
    """Multipliers for each value of each column in ``groups``.

    ``cells`` has those columns and ``tokens``; rows with equal groups may repeat.
    ``targets[column][value]`` is the wanted number of tokens.  The driver holds
    one number per value and, for Newton's step, one per pair of values.  A
    target of zero gives minus infinity.
    """
    names = [(g, v) for g in groups for v in targets[g]]
    place = {n: i for i, n in enumerate(names)}
    wanted = np.array([targets[g][v] for g, v in names], float)
    lam = np.where(wanted > 0, 0.0, -np.inf)
    scale = max(wanted.sum() / len(groups), 1.0)
    for _ in range(steps):
        score = sum((_lookup(F.col(g), {v: lam[place[g, v]] for v in targets[g]}) for g in groups), F.lit(0.0))
        rated = cells.withColumn("free", score < math.log(limit)).withColumn(
            "got", F.col("tokens") * F.least(F.exp(score), F.lit(float(limit))))
        sums = rated.groupBy(*groups).agg(F.sum("got").alias("got"), F.sum(F.col("got") * F.col("free").cast("int")).alias("slope")).collect()
        got, hessian = np.zeros(len(names)), np.zeros((len(names), len(names)))
        for row in sums:
            at = [place[g, row[g]] for g in groups]
            got[at] += row["got"]
            hessian[np.ix_(at, at)] += row["slope"]
        miss = np.where(np.isfinite(lam), wanted - got, 0.0)
        if np.abs(miss).max(initial=0.0) <= tolerance * scale:
            break
        step = np.linalg.lstsq(hessian + 1e-12 * scale * np.eye(len(names)), miss, rcond=None)[0]
        lam = lam + np.clip(step, -1.0, 1.0)
        lam = np.minimum(lam, math.log(limit)) if len(groups) == 1 else lam
    return {g: {v: float(lam[place[g, v]]) for v in targets[g]} for g in groups}


def _lookup(column, values: dict):
    """The number that belongs to a column's value, null included."""
    known = {k: v for k, v in values.items() if k is not None}
    found = F.lit(values.get(None, 0.0))
    if known:
        pairs = F.create_map(*[F.lit(x) for item in known.items() for x in item])
        found = F.when(column.isNull(), found).otherwise(F.element_at(pairs, column))
    return found


def _deal(block: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for one block of documents of equal groups.

    Large documents come first and each rounding error is carried on, so the
    error that remains is about half of the smallest document.
    """
    block = block.sort_values(["size", "order", "row"], ascending=[False, True, True])
    copies, owed = [], 0.0
    for size, rate in zip(block["size"].tolist(), block["rate"].tolist()):
        base = math.floor(rate + 1e-9)
        rest = max(rate - base, 0.0)
        owed += rest * size
        extra = int(rest > 1e-9 and owed >= size / 2)
        owed -= extra * size
        copies.append(base + extra)
    return pd.DataFrame({"row": block["row"], "copies": copies})


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, limit: int = MAX_COPIES) -> DataFrame:
    """How often a mix of all sources takes each document.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the total number of words.  ``docs`` needs doc_id, source and text; other
    columns are ignored.  Returns one row per input row: doc_id, source, size
    (words), source_size, target (of its source), copies and taken (words).
    No copies exceed ``limit``; texts without words, null included, have size 0
    and are taken once if their source is wanted at least once per document.
    The number of sources is that of a configuration, not of the data.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.monotonically_increasing_id().alias("row"),
                        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"))
    sized = sized.checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("tokens"), F.count("*").alias("docs"))
    sources = sorted(sources.collect(), key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    names = [r["source"] for r in sources]
    targets = source_targets([r["tokens"] for r in sources], [weights[i % len(weights)] for i in range(len(sources))], limit)
    cells = sized.select("source", F.col("size").alias("tokens"))
    multipliers = balance(cells, ["source"], {"source": dict(zip(names, targets))}, limit)["source"] if names else {None: 0.0}

    source = F.col("source")
    blocks = _lookup(source, {r["source"]: float(1 + r["docs"] // BLOCK_DOCS) for r in sources} or {None: 1.0})
    order = F.xxhash64("doc_id")
    rated = sized.select("source", "row", "size", order.alias("order"), F.pmod(order, blocks.cast("long")).alias("block"),
                         F.least(F.exp(_lookup(source, multipliers)), F.lit(float(limit))).alias("rate"))
    dealt = rated.groupBy("source", "block").applyInPandas(_deal, "row long, copies long")
    known = sized.withColumns({
        "source_size": _lookup(source, {r["source"]: float(r["tokens"]) for r in sources} or {None: 0.0}).cast("long"),
        "target": _lookup(source, dict(zip(names, targets)) or {None: 0.0})})
    return known.join(dealt, "row").select("doc_id", "source", "size", "source_size", "target", "copies",
                                           (F.col("copies") * F.col("size")).alias("taken"))
