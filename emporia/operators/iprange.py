"""IP location ranges: cleaning, display, search, checks and the range lookup.

The range table holds inclusive IPv4 ranges ``(beginIp, endIp)`` with a place
text (``country``, which really holds province and city) and a network label
(``area``).  A bare ``between`` join would plan as a nested-loop join, so the
lookup goes through *tiles*: the ranges are cut at every /16 block boundary
and at every point where the winning range changes, giving disjoint pieces
keyed by block.  A fact then finds its tile with an equi-join on the block
plus a range condition, which Spark runs as a hash join with at most one match
per address.  Tiles too many to broadcast are sorted together with the facts
instead, block by block, and each address takes the last tile before it.
"""

from __future__ import annotations

import heapq
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.ip import dotted, ip_bucket, ip_key
from emporia.operators.lookups import HOT_KEY_ROWS, HOT_KEY_SALTS, hot_keys, small_enough

# Labels of the range table (the IP database's own conventions): the network
# placeholder, what it stands for, and the labels of an address not found.
PLACEHOLDER_AREA = "CZ88.NET"
LOCAL_NETWORK = "本机或本网络"
UNKNOWN_COUNTRY = "未知国家"
UNKNOWN_AREA = "未知地区"

_ASCII_SPACE = "[ \\t\\n\\r\\f\\u000B]"


def clean_ip_ranges(ranges: DataFrame) -> DataFrame:
    """Placeholder labels become the local-network label, absent labels the unknown one."""
    area = F.col("area")
    stripped = F.regexp_replace(area, f"^{_ASCII_SPACE}+|{_ASCII_SPACE}+$", "")
    cleaned = (
        F.when(area.isNull(), F.lit(UNKNOWN_AREA))
        .when(stripped == PLACEHOLDER_AREA, F.lit(LOCAL_NETWORK))
        .otherwise(area)
    )
    return ranges.select("beginIp", "endIp", "country", cleaned.alias("area"))


def format_ip_ranges(ranges: DataFrame) -> DataFrame:
    """Bounds shown as dotted text next to the numbers."""
    return ranges.select(
        "beginIp", "endIp", dotted("beginIp").alias("beginText"), dotted("endIp").alias("endText")
    )


def ip_ranges_by_place(ranges: DataFrame, s: str = "浙江") -> DataFrame:
    """Ranges whose place or network label contains ``s`` (case-sensitive)."""
    hit = F.col("country").contains(s) | F.coalesce(F.col("area").contains(s), F.lit(False))
    return ranges.filter(hit).select(
        dotted("beginIp").alias("beginText"), dotted("endIp").alias("endText"), "country", "area"
    )


def _blocks(ranges: DataFrame) -> DataFrame:
    """Each valid range once per /16 block it touches."""
    return ranges.filter(F.col("beginIp") <= F.col("endIp")).withColumn(
        "block", F.explode(F.sequence(ip_bucket("beginIp"), ip_bucket("endIp")))
    )


def ip_range_overlaps(ranges: DataFrame) -> DataFrame:
    """Pairs of ranges sharing an address, and inverted ranges.

    Two ranges overlap exactly when the one that sorts second starts inside
    the first, so each range's start is looked up (block equi-join plus range
    condition) among the ranges of its block.
    """
    blocks = _blocks(ranges.select("beginIp", "endIp"))
    firsts = blocks.select(F.col("block"), F.col("beginIp").alias("aBegin"), F.col("endIp").alias("aEnd"))
    # Only a range that starts inside an earlier range of its start block can be
    # the second of a pair; a running maximum finds those, so the pairwise
    # join runs on them alone.
    order = Window.partitionBy("block").orderBy("beginIp", "endIp").rowsBetween(Window.unboundedPreceding, -1)
    seconds = (
        blocks.withColumn("_earlierEnd", F.max("endIp").over(order))
        .filter((F.col("block") == ip_bucket("beginIp")) & (F.col("beginIp") <= F.col("_earlierEnd")))
        .select("block", F.col("beginIp").alias("bBegin"), F.col("endIp").alias("bEnd"))
    )
    first_sorts_first = (F.col("aBegin") < F.col("bBegin")) | (
        (F.col("aBegin") == F.col("bBegin")) & (F.col("aEnd") < F.col("bEnd"))
    )
    pairs = (
        seconds.join(firsts, "block")
        .filter((F.col("aBegin") <= F.col("bBegin")) & (F.col("bBegin") <= F.col("aEnd")) & first_sorts_first)
        .select(
            F.col("aBegin").alias("beginIp"), F.col("aEnd").alias("endIp"),
            F.col("bBegin").alias("otherBeginIp"), F.col("bEnd").alias("otherEndIp"),
        )
        .dropDuplicates()
    )
    inverted = ranges.filter(F.col("beginIp") > F.col("endIp")).select(
        "beginIp", "endIp",
        F.lit(None).cast("bigint").alias("otherBeginIp"), F.lit(None).cast("bigint").alias("otherEndIp"),
    )
    return pairs.unionByName(inverted)


TILE_SCHEMA = "zone BIGINT, lo BIGINT, hi BIGINT, country STRING, area STRING"

# Tiles are computed per zone of 2^24 addresses (a /8): at most 256 groups,
# each holding only the ranges that touch it.
ZONE_BITS = 24


def _tile_zone(zone_ranges: pd.DataFrame) -> pd.DataFrame:
    """Disjoint tiles of one zone; each address maps to the containing range
    with the greatest beginIp.  A sweep over the range ends with a heap of the
    ranges started so far, ordered by beginIp."""
    zone = int(zone_ranges["zone"].iloc[0])
    start, stop = zone << ZONE_BITS, ((zone + 1) << ZONE_BITS) - 1
    lo = zone_ranges["beginIp"].clip(lower=start).to_numpy()
    hi = zone_ranges["endIp"].clip(upper=stop).to_numpy()
    begin = zone_ranges["beginIp"].to_numpy()
    country = zone_ranges["country"].to_numpy()
    area = zone_ranges["area"].to_numpy()
    points = sorted(set(lo.tolist()) | {h + 1 for h in hi.tolist() if h < stop})
    order = sorted(range(len(lo)), key=lambda i: lo[i])
    active: list[tuple[int, int]] = []
    out: list[list[int]] = []
    pushed = 0
    for j, p in enumerate(points):
        while pushed < len(order) and lo[order[pushed]] <= p:
            i = order[pushed]
            heapq.heappush(active, (-int(begin[i]), i))
            pushed += 1
        while active and hi[active[0][1]] < p:
            heapq.heappop(active)
        if not active:
            continue
        i = active[0][1]
        end = (points[j + 1] - 1) if j + 1 < len(points) else stop
        if out and out[-1][2] == i and out[-1][1] == p - 1:
            out[-1][1] = end
        else:
            out.append([p, end, i])
    rows = [(zone, s, e, country[i], area[i]) for s, e, i in out]
    return pd.DataFrame(rows, columns=["zone", "lo", "hi", "country", "area"])


# The tiling function travels with each task by value, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _flagged_blocks(ranges: DataFrame) -> DataFrame:
    """Block rows with ``_overlaps``: the range starts inside an earlier range of the block."""
    order = Window.partitionBy("block").orderBy("beginIp", "endIp").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = _blocks(ranges.select("beginIp", "endIp"))
    return blocks.withColumn("_overlaps", F.coalesce(F.col("beginIp") <= F.max("endIp").over(order), F.lit(False)))


def inspect_ranges(ranges: DataFrame, max_ranges: int | None = None) -> tuple[bool, bool]:
    """(disjoint, broadcastable) of a range table, found in one job.

    ``broadcastable`` holds when the valid ranges number at most
    ``max_ranges`` (default :data:`MAX_BROADCAST_RANGES`).
    """
    limit = MAX_BROADCAST_RANGES if max_ranges is None else max_ranges
    row = _flagged_blocks(ranges).agg(
        F.max(F.col("_overlaps").cast("int")).alias("overlaps"),
        F.count_if(F.col("block") == ip_bucket("beginIp")).alias("ranges"),
    ).first()
    return not bool(row["overlaps"]), (row["ranges"] or 0) <= limit


def has_overlaps(ranges: DataFrame) -> bool:
    """True when two ranges share an address.

    Two overlapping ranges share an address x and both touch x's /16 block, so
    within each block, sorted by start, one of them starts no later than the
    greatest end seen before it.  A sort per block, not a pairwise join.
    """
    return _flagged_blocks(ranges).filter(F.col("_overlaps")).limit(1).count() > 0


def location_tiles(ranges: DataFrame, disjoint: bool | None = None) -> DataFrame:
    """Cleaned ranges cut into disjoint tiles, keyed by the /16 blocks they cover.

    Disjoint ranges are their own tiles.  Otherwise the tiles of each /8 zone
    come from one pandas sweep.  ``disjoint=None`` checks the table first.  A
    tile spanning several /16 blocks is listed once per block so that the
    lookup can join on the block; at most one tile contains an address.
    """
    valid = clean_ip_ranges(ranges).filter(F.col("beginIp") <= F.col("endIp"))
    if disjoint is None:
        disjoint = not has_overlaps(ranges)
    if disjoint:
        tiles = valid.select(F.col("beginIp").alias("lo"), F.col("endIp").alias("hi"), "country", "area")
    else:
        zoned = valid.withColumn(
            "zone",
            F.explode(F.sequence(F.shiftright("beginIp", ZONE_BITS), F.shiftright("endIp", ZONE_BITS))),
        )
        tiles = zoned.groupBy("zone").applyInPandas(_tile_zone, schema=TILE_SCHEMA)
    return tiles.select(
        F.explode(F.sequence(ip_bucket("lo"), ip_bucket("hi"))).alias("block"), "lo", "hi", "country", "area"
    )


def _join_last_start(tagged: DataFrame, tiles: DataFrame, hot_rows: int) -> DataFrame:
    """Left join of each address with its tile: the last of its block that starts by it, if it reaches that far.

    Facts and tiles are sorted together and read once.  A join on the block
    would compare each address with all tiles of its block, and blocks fill up
    as the range table grows.
    """
    # A block can be hot (one crawler address sends a large share of all
    # lines): salt its facts and repeat its tiles once per salt.  Invalid
    # addresses have no block, so no tiles either, and are always spread.
    block, salts = F.col("_ipBlock"), F.sequence(F.lit(0), F.lit(HOT_KEY_SALTS - 1))
    hot = hot_keys(tagged, block, hot_rows)
    row_hash = F.xxhash64(*[F.col(c) for c, d in tagged.dtypes if not d.startswith("map")])
    salt = F.when(block.isNull() | block.isin(hot), F.pmod(row_hash, F.lit(HOT_KEY_SALTS))).otherwise(F.lit(0))
    starts = tiles.select(
        F.col("_block").alias("_ipBlock"), F.col("_lo").alias("_ipKey"), F.struct("_hi", "_country", "_area").alias("_tile"),
        F.explode(F.when(F.col("_block").isin(hot), salts).otherwise(F.array(F.lit(0)))).alias("_salt"),
        F.lit(False).alias("_isFact"))
    rows = tagged.withColumns({"_salt": salt, "_isFact": F.lit(True)}).unionByName(starts, allowMissingColumns=True)
    so_far = Window.partitionBy("_ipBlock", "_salt").orderBy("_ipKey", "_isFact").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("_tile", F.last("_tile", ignorenulls=True).over(so_far)).filter("_isFact").select(
        *tagged.columns, F.when(F.col("_ipKey") <= F.col("_tile._hi"), block).alias("_block"),
        F.col("_tile._country").alias("_country"), F.col("_tile._area").alias("_area"))


def lookup_ip_location(facts: DataFrame, ip: Column | str, tiles: DataFrame,
                       country: str = "country", area: str = "area", broadcast: bool = True,
                       hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Add the place and network label of each address; misses get the unknown labels.

    ``broadcast`` ships the tiles to every task; see :func:`inspect_ranges`.
    """
    key = ip_key(ip)
    tagged = facts.withColumn("_ipKey", key).withColumn("_ipBlock", ip_bucket(F.col("_ipKey")))
    t = tiles.select(F.col("block").alias("_block"), F.col("lo").alias("_lo"), F.col("hi").alias("_hi"),
                     F.col("country").alias("_country"), F.col("area").alias("_area"))
    if broadcast:
        within = F.col("_ipKey").between(F.col("_lo"), F.col("_hi"))
        joined = tagged.join(F.broadcast(t), (F.col("_ipBlock") == F.col("_block")) & within, "left")
    else:
        joined = _join_last_start(tagged, t, hot_rows)
    found = F.col("_block").isNotNull()
    return joined.select(
        *[c for c in facts.columns if c not in (country, area)],
        F.when(found, F.col("_country")).otherwise(F.lit(UNKNOWN_COUNTRY)).alias(country),
        F.when(found, F.col("_area")).otherwise(F.lit(UNKNOWN_AREA)).alias(area),
    )


# Disjoint tiles number at most twice the ranges plus one per zone, and their
# block listing adds at most one row per /16 block (65,536).  Every micro-batch
# ships them anew, so this keeps one broadcast near 10 MB.
MAX_BROADCAST_RANGES = 50_000


def tiles_broadcastable(ranges: DataFrame, max_ranges: int | None = MAX_BROADCAST_RANGES) -> bool:
    """True when the range table is small enough for its tiles to be broadcast."""
    return small_enough(ranges, max_ranges)
