"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir), where ``docs`` is what the stage before
it kept and ``sf_dir`` the folder of the input tables, and returns the rows that
go on.  All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm import exact, mixing, neardup, packing, toxicity
from emporia.llm.queries import read, toxicity_model
from emporia.streaming.work import checkpoint_root, new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = toxicity_model(spark, docs, sf_dir)
    return docs.where(toxicity.toxicity(F.col("text"), model) < toxicity.THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text: that with the largest doc_id."""
    kept = exact.exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest"))
    marked = docs.withColumn("_sha", exact.text_digest(F.col("text")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_sha") == F.col("_digest"))
    return marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_sha"]).select(docs.columns)


def with_row_numbers(docs: DataFrame) -> DataFrame:
    """Adds ``_row``: the doc_id or, if rows share or lack one, a number of each row that rises with it."""
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn("_row", F.col("doc_id"))
    checkpoint_root(docs.sparkSession)
    order = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    ordered = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.withColumn("_row", F.monotonically_increasing_id()).checkpoint()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest doc_id."""
    rows = with_row_numbers(docs)
    dropped = neardup.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).where("not kept")
    return rows.join(dropped.select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it, which may be never."""
    rows = with_row_numbers(docs)
    copies = mixing.mix_sources(rows.select(F.col("_row").alias("doc_id"), "source", "text")).where("copies > 0").select(
        F.col("doc_id").alias("_row"), F.col("copies").alias("_copies"))
    return rows.join(copies, "_row").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of power-of-two lengths."""
    return packing.pack_binary(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each stage's rows are written once and read by the next."""
    folder, docs = new_work_dir(spark, "corpus"), read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
