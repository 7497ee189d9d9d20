"""A training corpus from raw documents, in stages.

Each stage takes ``(spark, documents, folder)`` and returns documents for the
next.  ``run`` writes every stage's result as Parquet to the cluster's shared
folder and reads it again, so a lost executor never costs more than the stage
that was running.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riftstats.llm import bpe, jobs, line_quality, mixing, near_duplicates, passages
from riftstats.sources.store import storage_root
from riftstats.sources.tables import read_table


def drop_low_quality(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that the line quality model accepts."""
    model = line_quality.fit_line_quality(documents, read_table(spark, folder, "labels", "doc_id", "quality"))
    scored = line_quality.score_quality(documents, model, whole=True).where(F.col("score") >= jobs.QUALITY_THRESHOLD)
    return scored.select("row.*", F.col("body").alias("text")).select(*documents.columns)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    dropped = near_duplicates.near_duplicates(documents).where("not kept").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that an earlier one holds."""
    cut = passages.remove_repeats(documents, whole=True).select("row.*", "text")
    return cut.withColumn("n_chars", F.char_length("text").cast(dict(documents.dtypes)["n_chars"])).select(*documents.columns)


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Each document as many times as its source's weight asks for; one without an id stays once."""
    copies = mixing.mix_domains(documents).groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    repeated = documents.join(copies, "doc_id", "left").withColumn("_copies", F.coalesce("_copies", F.lit(1))).where("_copies > 0")
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*documents.columns)


def encode(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    encoded = bpe.encode_texts(documents, jobs.tokenizer_file("word_bpe_49k.json"))
    return encoded.select("doc_id", "n_tokens", F.split(F.nullif("ids", F.lit("")), " ").cast("array<int>").alias("ids"))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded corpus made from the table ``documents`` in ``folder``."""
    documents = read_table(spark, folder, "documents")
    root = f"{storage_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, documents, folder).write.parquet(f"{root}/{name}")
        documents = spark.read.parquet(f"{root}/{name}")
    return documents
