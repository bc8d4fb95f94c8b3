"""The operators applied to whole tables under one folder, ``<base>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm import exact, fingerprints, mixing, neardup, packing, pages, quality, toxicity
from emporia.llm.neighbours import with_next
from emporia.sources.tables import table_path


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, with their likeness.

    The edited text ends with the beginning of the next document (by descending
    doc_id, the first following the last) instead of its own second half.
    """
    docs = read(spark, base, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(fingerprints.with_fingerprint(docs), "doc_id", ["fingerprint", "text"])
    half = F.floor(F.length("text") / 2).cast("int")
    pairs = pairs.withColumn("edited", F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half),
                                                F.substring(F.col("next_text"), F.lit(1), half)))
    pairs = pairs.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                         "fingerprint", fingerprints.fingerprint(F.col("edited")).alias("edited_fingerprint"), "next_fingerprint")
    return pairs.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                        fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words a mix of all sources by weight takes from each document."""
    return mixing.mix_sources(read(spark, base, "documents"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The article text of every web page."""
    texts = pages.extract_text(read(spark, base, "pages"), pages.train(spark))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def binary_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document's token ids in sequences of power-of-two lengths, ids given by their checksum."""
    pieces = packing.pack_binary(read(spark, base, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return neardup.near_duplicates(read(spark, base, "documents"), words=3, percent=85)


def token_matrices(spark: SparkSession, base: str) -> DataFrame:
    """All documents as rows of packed id matrices."""
    return packing.pack_rows(read(spark, base, "documents"))


def equal_texts(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents with identical texts, and the one of each that stays."""
    return exact.exact_duplicates(read(spark, base, "documents"))


def in_training(doc_id: str = "doc_id"):
    """Two thirds of all documents, by their id; the others stay unseen for measuring."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 != 1


def toxicity_model(spark: SparkSession, docs: DataFrame, base: str) -> toxicity.ToxicityModel:
    return toxicity.fit(docs, read(spark, base, "labels").where(in_training()))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document by a classifier that is trained on two thirds of the labels."""
    docs = read(spark, base, "documents")
    score = toxicity.toxicity(F.col("text"), toxicity_model(spark, docs, base))
    return docs.select("doc_id", F.coalesce(~in_training(), F.lit(False)).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Counts of every document's text and whether it passes the quality rules that the labels certify for its language."""
    return quality.check_quality(read(spark, base, "documents"), read(spark, base, "labels"))
