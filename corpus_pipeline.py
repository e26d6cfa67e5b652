"""From raw documents to tokens: filter, remove repeated lines and near duplicates, mix sources, encode.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, base_dir)`` and works on all
that the stage before it kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm import bpe, jobs, line_dedup, mixing, ngram_join, quality_classifier
from examflow.llm.tables import only_results, read_table


def keep_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return quality_classifier.keep_good(docs, jobs.quality_model(spark, base_dir, docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without lines that occur elsewhere; those left without a word go."""
    cleaned = line_dedup.remove_repeated_lines(docs).where(F.expr("removed_lines = 0") | F.col("text").rlike(r"[\p{L}\p{N}]"))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def keyed(docs: DataFrame) -> DataFrame:
    """Rows with a key of id and text, so that rows which share an id stay apart."""
    return docs.withColumn("_key", F.struct("doc_id", F.xxhash64("text").alias("version")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    rows = keyed(docs)
    groups = ngram_join.near_duplicates(rows, doc_id="_key")
    kept = groups.select(F.col("component_id").alias("_key")).distinct()
    return rows.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Whole documents, left out or repeated so that sources come near their target weights."""
    rows = keyed(docs)
    copies = mixing.mix(rows, doc_id="_key").where("copies > 0").select("_key", "copies").dropDuplicates(["_key"])
    repeated = rows.join(copies, "_key").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe.encode_documents(docs, bpe.default_tokenizer())


STAGES = [
    ("quality classifier", keep_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("encoding", encode),
]


@only_results
def through(stages: list, spark: SparkSession, base_dir: str) -> DataFrame:
    """Result of the last of ``stages``, each of which reads what the one before it wrote."""
    *earlier, (_, stage) = stages
    docs = through(earlier, spark, base_dir) if earlier else read_table(spark, base_dir, "documents")
    return stage(spark, docs, base_dir)


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; a result is deleted when the next stage has written its own."""
    return through(STAGES, spark, base_dir)
