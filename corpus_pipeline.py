"""Turn a table of documents into token ids for training, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that
the one before it kept. ``run`` writes every stage's result as Parquet in the
shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamhealth.llm import language, mixing, quality, queries, similar_sets, tokens
from streamhealth.llm.storage import stored
from streamhealth.llm.texts import small_batches
from streamhealth.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that most of their nearest labelled examples speak for."""
    model = queries.quality_model(spark, docs, data_dir)
    return docs.where(quality.quality_score(F.col("text"), model) >= queries.GOOD_FROM)


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents written in a language; those without a letter go.

    Where no document names its language, nothing can be learned and all stay.
    """
    model = queries.language_model(docs)
    if not model.members:
        return docs
    return docs.where(language.language(F.col("text"), model)["lang"] != language.UNDETERMINED)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies (four fifths of their five-word shingles)."""
    return similar_sets.without_copies(docs, "doc_id", "text")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their place in a mix in which every stretch follows the sources' target weights.

    Files are read back in any order: ``slot`` and ``start`` are what holds the mix.
    They take the place of columns of the documents with these names.
    """
    placed = mixing.mix(docs, "doc_id", "text", "source")
    own = [F.col("record")[name].alias(name) for name in docs.columns if name.lower() not in ("slot", "start")]
    return placed.orderBy("slot", "start").select(*own, "slot", "start")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, whether they decode to exactly its text, and its place in the mix."""
    ranks = tokens.read_ranks(queries.default_rank_file())
    small_batches(spark)
    both = docs.select("doc_id", "source", "slot", "start", "text", tokens.round_trip(F.col("text"), ranks).alias("both"))
    same = F.col("both.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    n_tokens = (F.octet_length("both.ids") / 4).cast("long").alias("n_tokens")
    return both.select("doc_id", "source", "slot", "start", n_tokens, "both.ids", same.alias("exact"))


STAGES = [
    ("quality", keep_good),
    ("language", keep_languages),
    ("near copies", keep_one_copy),
    ("mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
