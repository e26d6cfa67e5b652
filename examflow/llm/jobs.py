"""Jobs over a folder of corpus tables: each takes ``(spark, base_dir)`` and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm import (
    alignment,
    bpe,
    html_text,
    language_model,
    line_dedup,
    mixing,
    nearest,
    ngram_join,
    quality_classifier,
    quality_rules,
    secret_scan,
    toxicity,
    whitening,
)
from examflow.llm.tables import read_table


def quality_model(spark: SparkSession, base_dir: str, docs: DataFrame) -> quality_classifier.QualityModel:
    """The document model fitted on labelled documents; good ones are of high quality and not toxic."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return quality_classifier.fit(docs, read_table(spark, base_dir, "labels").select("doc_id", good.alias("label")))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posterior quality of every document, and whether to keep it."""
    docs = read_table(spark, base_dir, "documents")
    return quality_classifier.classify(docs, quality_model(spark, base_dir, docs))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of near-duplicate documents that each document belongs to."""
    return ngram_join.near_duplicates(read_table(spark, base_dir, "documents"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read_table(spark, base_dir, "pages").select("page_id", "url", "html"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets per document: counts and a digest of the known shapes, and all spans."""
    found = secret_scan.scan_secrets(read_table(spark, base_dir, "documents"))

    def count(name: str) -> Column:
        return F.size(F.filter("known", lambda s: s["name"] == name)).cast("long").alias(f"n_{name}")

    return found.select(
        "doc_id", *[count(kind.name) for kind in secret_scan.BASE_KINDS],
        F.sha2(secret_scan.joined(F.col("known")), 256).alias("base_sha256"), secret_scan.joined(F.col("secrets")).alias("spans"),
    )


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words to take from every document so that sources reach their target weights."""
    return mixing.mix(read_table(spark, base_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under a model trained on six sevenths of them."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2, F.lit(False))
    docs = read_table(spark, base_dir, "documents")
    scored = language_model.score(docs, language_model.train(docs.where(~held_out)))
    return scored.withColumn("held_out", held_out)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    return bpe.encode_documents(read_table(spark, base_dir, "documents"), bpe.default_tokenizer(), keep_ids=False)


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents after the removal of lines that occur elsewhere, and how many each lost."""
    return line_dedup.remove_repeated_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"))


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements of every document, the rules it fails and the verdict of the current policy."""
    rows = quality_rules.ledger(read_table(spark, base_dir, "documents"))
    base, current = quality_rules.Policy.named("v1"), quality_rules.Policy.named("v2")
    return rows.withColumn("base_failed", ~quality_rules.passes(base)).withColumn("kept", quality_rules.passes(current))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector on the first 32 principal components, each scaled to unit variance."""
    return whitening.whiten(read_table(spark, base_dir, "embeddings"))


def token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up on every document."""
    return alignment.align_tokenizers(read_table(spark, base_dir, "documents"))[0]


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document under a model that learns from four fifths of the labels."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))
    docs = read_table(spark, base_dir, "documents")
    model = toxicity.fit(docs, read_table(spark, base_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
