"""The operators of this subpackage applied to whole tables.

Every job takes ``(spark, folder)`` and returns one row per result.  Tokenizer
files are read from the folder named by the environment variable
TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riftstats.llm import binary_codes, block_search, bpe, fill_middle, lexical_search, licences, line_quality, mixing, near_duplicates, packing, passages, token_counts
from riftstats.sources.tables import read_table

#: A document longer than this many tokens does not fit one training sequence.
SEQUENCE_TOKENS = 512
#: Documents scored under this are rejected.
QUALITY_THRESHOLD = 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    documents = read_table(spark, folder, "documents", "doc_id", "text")
    counts = token_counts.count_tokens(documents, tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    documents = read_table(spark, folder, "documents", "doc_id", "text")
    encoded = bpe.encode_texts(documents, tokenizer_file("word_bpe_49k.json"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from labels outside the held-out fold."""
    documents = read_table(spark, folder, "documents", "doc_id", "text")
    labels = read_table(spark, folder, "labels", "doc_id", "quality")
    model = line_quality.fit_line_quality(documents, labels.where(~line_quality.in_fold(F.col("doc_id"))))
    scored = line_quality.score_quality(documents, model)
    return scored.select("doc_id", line_quality.in_fold(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"), "n_lines", "bad_lines")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of near equal size."""
    packed = packing.pack_shards(read_table(spark, folder, "documents", "doc_id", "text"))
    return packed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors found nearest to every twentieth one, by inner product."""
    vectors = read_table(spark, folder, "embeddings", "vec_id", "embedding")
    found = binary_codes.nearest(binary_codes.encode_vectors(vectors), vectors.where("vec_id % 20 = 0"), k=20)
    return found.withColumnRenamed("id", "vec_id")


def top_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest scores of every fiftieth vector over whole-number components."""
    vectors = read_table(spark, folder, "embeddings", "vec_id", "embedding")
    terms = vectors.select("vec_id", block_search.whole_numbers(F.col("embedding")).alias("terms"))
    return block_search.top_k(terms, terms.where("vec_id % 50 = 0"), k=5).withColumnRenamed("id", "vec_id")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat a passage of an earlier one, and a digest of the rest."""
    left = passages.remove_repeats(read_table(spark, folder, "documents", "doc_id", "text"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents", "doc_id", "text"))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use every document so that large sources weigh less and small ones more."""
    return mixing.mix_domains(read_table(spark, folder, "documents", "doc_id", "text", "source"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in every document."""
    documents = read_table(spark, folder, "documents", "doc_id", "text")
    return licences.scan_licences(documents, licences.train_licences(documents))


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text and of the text turned back."""
    made = fill_middle.fill_in_middle(read_table(spark, folder, "documents", "doc_id", "text"))
    restored = fill_middle.restore_text(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored, 256).alias("restored_sha256"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    documents = read_table(spark, folder, "documents", "doc_id", "text")
    return lexical_search.rank_documents(documents, read_table(spark, folder, "benchmark", "item_id", "text"), k=10)
