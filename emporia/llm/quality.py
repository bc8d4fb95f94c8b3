"""Quality rules whose cutoffs are chosen from labelled documents, with a limit on good documents lost.

Half of the labelled documents propose a cutoff for each rule and an order in
which rules join; the other half certifies them.  In each stratum (a language)
rules join while an exact binomial test shows that all of them together reject
at most a stated share of good documents.  Rules that cannot be certified, for
instance for want of labels, reject nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.streaming.work import checkpoint_root

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
FALSE_REJECTIONS = 0.02  # largest share of a stratum's good documents that the rules may reject
ERROR_CHANCE = 0.05  # chance that the promise fails in any stratum
GOOD_WEIGHT = 20  # a cutoff must catch so many bad documents for each good one that it rejects
BROADCAST_STRATA = 10_000

# Each rule rejects a ratio of two counts above its cutoff; the cutoffs to choose from, from loose to strict.
RULES = {
    "symbols in a word": ("n_symbols", "n_words", (2.0, 1.0, 0.5, 0.3, 0.2, 0.1, 0.05)),
    "share of repeated lines": ("n_dup_lines", "n_lines", (0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1)),
    "share of repeated words": ("n_repeat_words", "n_words", (0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15)),
    "long words": ("word_chars", "n_words", (14.0, 12.0, 10.0, 9.0, 8.0, 7.0, 6.5)),
    "short words": ("-word_chars", "n_words", (-2.0, -2.5, -3.0, -3.25, -3.5, -3.75, -4.0)),
}
WHITE_SPACE = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def text_measures(docs: DataFrame) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words, all counted over whole texts.

    Words are runs without white space; lines without a word do not count.
    n_repeat_words counts the words inside windows of three words that occur
    more than once.  Existing columns of these names are replaced, and the text
    is taken out.
    """
    text = F.coalesce("text", F.lit(""))
    kept = [c for c in docs.columns if c not in (
        "text", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")]
    spoken = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    # Each step's arrays are used twice by the next one, so Spark computes them once.
    split = docs.select(
        *kept, F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("_words"), spoken.alias("_lines"),
        F.length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"))
    n = F.size("_words")
    pairs = F.zip_with("_words", F.slice("_words", 2, F.greatest(n, F.lit(1))), lambda a, b: F.xxhash64(a, b))
    windows = F.zip_with(pairs, F.slice("_words", 3, F.greatest(n, F.lit(1))), lambda ab, c: F.xxhash64(ab, c))
    counted = split.select(
        *kept, n.cast("long").alias("n_words"), "word_chars", "n_symbols", F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.slice(windows, 1, F.greatest(n - 2, F.lit(0))).alias("_windows"))
    placed = F.sort_array(F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    ordered = counted.withColumn("_placed", F.when(
        F.size("_windows") > F.size(F.array_distinct("_windows")), placed)).drop("_windows")
    again = F.zip_with("_placed", F.slice("_placed", 2, F.size("_placed")), lambda a, b: F.when(
        a["w"] == b["w"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))
    repeated = ordered.withColumn("_at", F.sort_array(F.array_distinct(F.flatten(again)))).drop("_placed")
    covered = F.zip_with("_at", F.slice("_at", 2, F.size("_at")), lambda a, b: F.coalesce(F.least(b - a, F.lit(3)), F.lit(3)))
    return repeated.withColumn("n_repeat_words", F.coalesce(_sum(covered), F.lit(0))).drop("_at")


def at_most(k: Column, n: Column, share: float) -> Column:
    """Chance of at most ``k`` hits in ``n`` independent trials that each hit with chance ``share``.

    The terms are summed one by one; from the expected number on, which is never a
    convincing count, the chance is given as 1.
    """
    odds = share / (1 - share)

    def add(state: Column, i: Column) -> Column:
        log = F.when(i == 0, n * F.log1p(F.lit(-share))).otherwise(state["log"] + F.log((n - i + 1) / i * odds))
        return F.struct(log.alias("log"), (state["total"] + F.exp(log)).alias("total"))

    start = F.struct(F.lit(0.0).alias("log"), F.lit(0.0).alias("total"))
    return F.when(k >= n * share, 1.0).otherwise(
        F.aggregate(F.sequence(F.lit(0).cast("long"), k.cast("long")), start, add, lambda state: state["total"]))


def _levels() -> Column:
    """For each rule, how many of its cutoffs a document exceeds."""
    def exceeded(part: str, whole: str, cutoffs: tuple[float, ...]) -> Column:
        value = F.try_divide(F.expr(part), F.expr(whole))
        return sum((F.coalesce(value > c, F.lit(False)).cast("int") for c in cutoffs), F.lit(0))

    return F.array(*[exceeded(*rule) for rule in RULES.values()])


def _propose(labelled: DataFrame) -> DataFrame:
    """For each stratum its useful rules with the loosest of their best cutoffs, ranked by the good documents they cost."""
    met = labelled.select("stratum", "good", F.posexplode("levels").alias("rule", "level")).groupBy("stratum", "rule", "level").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    stricter = Window.partitionBy("stratum", "rule").orderBy(F.desc("level"))
    met = met.withColumns({"good": F.sum("good").over(stricter), "bad": F.sum("bad").over(stricter)}).where("level > 0")
    gain = F.col("bad") - GOOD_WEIGHT * F.col("good")
    best = met.where(gain > 0).groupBy("stratum", "rule").agg(F.max_by(F.struct("level", "good", "bad"), F.struct(gain, "level")).alias("best"))
    order = Window.partitionBy("stratum").orderBy(F.col("best.good") / F.col("best.bad"), F.desc("best.bad"), "rule")
    return best.select("stratum", "rule", "best.level", F.row_number().over(order).alias("rank"))


def certified_rules(measured: DataFrame, labels: DataFrame, share: float = FALSE_REJECTIONS,
                    error_chance: float = ERROR_CHANCE) -> DataFrame:
    """The rules that may reject documents: one row per stratum with ``rules``, a list of (rule, level).

    ``measured`` has doc_id, stratum, base_failed and levels; ``labels`` has
    doc_id and quality (1 good, 0 bad, others ignored).  Rules are numbered as in
    ``RULES``; a document fails one if it exceeds at least ``level`` of its cutoffs.
    """
    graded = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))
    labelled = measured.where("not base_failed").join(graded, "doc_id").select(
        "stratum", "good", "levels", (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1).alias("held_out")).checkpoint()
    proposed = _propose(labelled.where("not held_out")).checkpoint()
    strata = max(proposed.select("stratum").distinct().count(), 1)

    # Joins by a stratum that may hold most rows: the proposals are few and small, the documents come as counts.
    patterns = labelled.where("held_out and good").groupBy("stratum", "levels").agg(F.count("*").alias("n"))
    first = patterns.join(proposed, patterns.stratum.eqNullSafe(proposed.stratum)).groupBy(patterns.stratum, "levels", "n").agg(
        F.min(F.when(F.get("levels", F.col("rule")) >= F.col("level"), F.col("rank"))).alias("rank"))
    lost = first.groupBy("stratum", "rank").agg(F.sum("n").alias("n"))
    steps = proposed.alias("p").join(lost.alias("l"), F.col("p.stratum").eqNullSafe(F.col("l.stratum"))).groupBy(
        "p.stratum", "p.rule", "p.level", "p.rank").agg(
        F.sum("l.n").alias("n"), F.coalesce(F.sum(F.when(F.col("l.rank") <= F.col("p.rank"), F.col("l.n"))), F.lit(0)).alias("k"))
    # The chance grows with every rule that joins, so those that pass are the first ones: one test sequence a stratum.
    passed = steps.where(at_most(F.col("k"), F.col("n"), share) <= error_chance / strata)
    return passed.groupBy("stratum").agg(F.sort_array(F.collect_list(F.struct("rule", "level"))).alias("rules"))


def check_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", share: float = FALSE_REJECTIONS,
                  error_chance: float = ERROR_CHANCE) -> DataFrame:
    """Counts of every whole text, and whether the document is worth keeping.

    ``docs`` needs doc_id, text and the ``stratum`` column; other columns are
    ignored.  Returns one row per input row: doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed (fewer than 50 words, or
    more than half of them in repeated windows) and kept.  Null texts count as
    empty and fail; a stratum without enough labels, null included, keeps all
    that pass the base rules.
    """
    checkpoint_root(docs.sparkSession)
    measured = text_measures(docs.select(F.col("doc_id").cast("long"), F.col(stratum).cast("string").alias("stratum"), "text"))
    repeated = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    measured = measured.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repeated).checkpoint()
    measured = measured.withColumn("levels", _levels())
    rules = certified_rules(measured, labels, share, error_chance).withColumnRenamed("stratum", "_stratum").checkpoint()
    if rules.count() <= BROADCAST_STRATA:
        rules = F.broadcast(rules)
    judged = measured.join(rules, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
    rejected = F.coalesce(F.exists("rules", lambda r: F.get("levels", r["rule"]) >= r["level"]), F.lit(False))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & ~rejected).alias("kept"))
