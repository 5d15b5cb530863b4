"""Each collection job applied to the stored tables, whole."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamhealth.llm import kmeans_tree, language, metric_tree, mixing, quality, shards
from streamhealth.llm import packing, similar_sets, tokens, toxicity, warc
from streamhealth.llm.storage import new_path
from streamhealth.llm.texts import small_batches
from streamhealth.llm.vectors import usable
from streamhealth.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
GOOD_FROM = 0.3
TOXIC_FROM = 0.5


def default_rank_file() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def held_out(parts: int, part: int) -> Column:
    """Rows kept from every fit: one part of the documents, chosen by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").where(~held_out(5, 0))
    return labels.select(F.col("doc_id").alias("id"), F.col(label).alias("label"))


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.QualityModel:
    known = docs.select(F.col("doc_id").alias("id"), "text")
    return quality.fit_quality(known, _training_labels(spark, data_dir, "quality"))


def language_model(docs: DataFrame) -> language.LanguageModel:
    known = docs.where(~held_out(3, 1)).select(F.col("doc_id").alias("id"), "text", "lang")
    return language.fit_languages(known)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = _documents(spark, data_dir)
    model = quality_model(spark, docs, data_dir)
    scored = docs.select(
        "doc_id", held_out(5, 0).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document with the labelled examples that speak for it."""
    docs = _documents(spark, data_dir)
    known = docs.select(F.col("doc_id").alias("id"), "text")
    model = toxicity.fit_toxicity(known, _training_labels(spark, data_dir, "toxic"))
    found = docs.select(
        "doc_id", held_out(5, 0).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("found")
    )
    return found.select(
        "doc_id",
        "held_out",
        "found.score",
        (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "found.evidence",
    )


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those whose language is known."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language_model(docs)
    found = docs.select(
        "doc_id", held_out(3, 1).alias("held_out"), language.language(F.col("text"), model).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_tokens(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them.

    ``rank_file`` is a path on the machine that starts the job.
    """
    docs = _documents(spark, data_dir)
    ranks = tokens.read_ranks(rank_file or default_rank_file())
    small_batches(spark)
    both = docs.select("doc_id", tokens.round_trip(F.col("text"), ranks).alias("both")).select("doc_id", "both.*")
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """All documents in training sequences of 1024 tokens, as pieces with a checksum of their token ids.

    ``rank_file`` is a path on the machine that starts the job.
    """
    ranks = tokens.read_ranks(rank_file or default_rank_file())
    pieces = packing.pack_documents(_documents(spark, data_dir), "doc_id", "text", ranks)
    return pieces.select(
        F.col("id").alias("doc_id"),
        "start",
        (F.octet_length("ids") / packing.ID_BYTES).cast("long").alias("length"),
        F.crc32("ids").cast("long").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one of sixteen shards of nearly equal bytes."""
    docs = _documents(spark, data_dir)
    checksum = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).cast("long").alias("text_crc32")
    placed = shards.shard_by_bytes(docs, "doc_id", "text", 16, carry=[F.col("doc_id"), checksum])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a mix of all sources in which large sources count for less."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix(docs, "doc_id", "text", "source", carry=[F.col("doc_id")])


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to WARC files and read back, each payload stored once."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    archive = warc.write_pages(pages, "page_id", "url", "html", new_path(spark, "pages"))
    return warc.read_pages(spark, archive).select(
        F.expr("try_cast(id as bigint)").alias("page_id"),
        F.col("payload_bytes").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.expr("try_cast(refers_to as bigint)").alias("refers_to"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    found = similar_sets.similar_documents(_documents(spark, data_dir), "doc_id", "text", width=3, percent=90)
    return found.withColumnRenamed("id", "doc_id")


def closest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five closest others of every fiftieth embedding, exactly, on components in steps of 1/256."""
    rows = _vectors(spark, data_dir)
    whole = rows.select("id", F.transform("vector", lambda x: F.floor(x * 256).cast("double")).alias("vector"))
    return metric_tree.exact_top(whole, whole.where("id % 50 = 0"), 5)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty close others of every twentieth embedding, found by visiting the most promising leaves."""
    rows = _vectors(spark, data_dir).where(F.exists("vector", lambda x: x != 0))
    return kmeans_tree.approximate_top(rows, rows.where("id % 20 = 0"), 20)


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_table(spark, data_dir, "embeddings").where(usable(F.col("embedding")))
    return rows.select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
