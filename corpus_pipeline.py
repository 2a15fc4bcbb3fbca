"""Builds a training set from the stored documents, one operator after another.

Each stage reads what the one before has written.  All but the last return the
columns of ``documents``; the last returns training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.near_copies import drop_near_copies
from barwise.llm.packing import token_sequences
from barwise.llm.queries import TOXIC_SCORE, held_out
from barwise.llm.repeated_lines import drop_repeated_lines
from barwise.llm.source_mix import mixed_documents
from barwise.llm.toxicity import toxicity, train
from barwise.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), ~held_out(F.col("doc_id")))
    return docs.where(toxicity(F.col("text"), model) < TOXIC_SCORE)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents; a line that three or more of them share stays in one."""
    return drop_repeated_lines(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked by four or fewer differing bits."""
    return drop_near_copies(docs, width=4, max_bits=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the numbers that give their sources the weights 1, 2, 3, 1, 2, 3 and so on."""
    return mixed_documents(docs, F.array("source"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of five permitted lengths that hold the tokens of the documents."""
    return token_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near copies", drop_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stages applied to ``documents``, each result stored before the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
