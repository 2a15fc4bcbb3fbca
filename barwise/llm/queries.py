"""The operators applied to the stored tables ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each function takes a session and the folder of the tables, and returns one
result over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.exact_search import exact_top_k
from barwise.llm.near_copies import near_copy_groups
from barwise.llm.near_vectors import near_vectors
from barwise.llm.packing import token_sequences
from barwise.llm.repeated_lines import drop_repeated_lines
from barwise.llm.sentence_pieces import decoded, encoded
from barwise.llm.shards import assign_shards
from barwise.llm.source_mix import mix_sources
from barwise.llm.token_counts import token_counts
from barwise.llm.toxicity import toxicity, train
from barwise.llm.web_archives import read_records, write_archives
from barwise.session import run_dir

#: Texts with at least this score count as toxic.
TOXIC_SCORE = 0.7


def held_out(doc_id: Column) -> Column:
    """True for the third of all ids whose labels are kept for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, from a model that never saw the held-out labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), ~held_out(F.col("doc_id")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as read back from the archives it was written to, repeated payloads stored once."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    records = read_records(write_archives(pages, run_dir(spark, "web-archives")))
    payload = F.col("payload")
    return records.select(
        "page_id",
        F.coalesce(F.octet_length(payload).cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2(payload, 256), "digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    return token_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def exact_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches, by integer inner product, of every fiftieth vector."""
    return exact_top_k(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("id") % 50 == 0, k=5)


def shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line counts and digest of every document once lines that three or more documents share stay in one only."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    kept = drop_repeated_lines(docs, counts=("n_lines", "n_dropped"))
    return kept.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")
    )


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of every document, packed into training sequences of five permitted lengths."""
    return token_sequences(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def near_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """About twenty nearest vectors, by inner product, of every twentieth vector."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("id") % 20 == 0, k=20)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes that keep equal texts together."""
    placed = assign_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"), 8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return near_copy_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=4, max_bits=4)


def weighted_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources with weights 1, 2, 3, 1, 2, 3 and so on."""
    mixed = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"), F.array("source"))
    return mixed.select(
        "doc_id",
        "size",
        F.get("source_sizes", F.lit(0)).alias("source_size"),
        F.get("targets", F.lit(0)).alias("target"),
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's piece ids, and the digest of the text they decode to."""
    ids = encoded(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return decoded(ids).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
