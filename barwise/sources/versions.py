"""Partitioned stores that readers always see whole.

A publish writes the partitions it replaces into a new folder and then adds one
small file that names them.  That file is the switch: a reader looks up the
newest version of every partition once, and no published folder ever changes.
Earlier versions stay on disk; :func:`superseded` lists them, so that whoever
keeps the store can remove them once nobody reads them.

One writer at a time may publish to a store.
"""

from __future__ import annotations

from collections import defaultdict
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def manifest(spark: SparkSession, store: str) -> DataFrame | None:
    """What each publish replaced: its keys and ``version``; None for a store that has nothing yet."""
    try:
        return spark.read.parquet(f"{store}/_manifest")
    except AnalysisException:
        return None


def publish(
    rows: DataFrame, store: str, by: str, order: tuple[str, ...], keys: DataFrame | None = None, number: int | None = None
) -> None:
    """Replaces the partitions of ``rows`` in one step; other partitions stay.

    ``keys`` lists the values of column ``by`` to replace, and may carry further
    columns for the manifest.  A key without rows becomes empty.  By default the
    values that ``rows`` has are replaced.  ``number`` orders the versions: a later
    one must be larger, and publishing a number again does nothing.
    """
    spark = rows.sparkSession
    done = manifest(spark, store)
    if done is not None:
        if number is None:
            number = int(done.agg(F.max("version")).first()[0][:12]) + 1
        elif done.where(F.col("version").startswith(f"{number:012d}")).head(1):
            return
    version = f"{number or 0:012d}-{uuid4().hex}"
    folder = f"{store}/data/version={version}"
    rows.hint("rebalance", by).sortWithinPartitions(by, *order).write.partitionBy(by).parquet(folder)
    if keys is None:
        keys = spark.read.schema(rows.schema).parquet(folder).select(by).distinct()
    # a single file appears at once
    keys.withColumn("version", F.lit(version)).coalesce(1).write.mode("append").parquet(f"{store}/_manifest")


def current(spark: SparkSession, store: str, by: str, schema: str, only: list | None = None) -> DataFrame:
    """The newest version of every partition, or of those with a value in ``only``.

    ``schema`` lists the columns, ``by`` included.  The partitions' values pass
    through the driver: one small row for each session or symbol.
    """
    done = manifest(spark, store)
    if done is None:
        return spark.createDataFrame([], schema)
    newest = done.groupBy(by).agg(F.max("version").alias("version"))
    values = defaultdict(list)
    for row in (newest if only is None else newest.where(F.col(by).isin(only))).collect():
        values[row["version"]].append(row[by])
    if not values:
        return spark.createDataFrame([], schema)
    wanted: Column = F.lit(False)
    for version, keys in values.items():
        wanted = wanted | ((F.col("version") == version) & F.col(by).isin(keys))
    reader = spark.read.schema(f"{schema}, version string").option("basePath", f"{store}/data")
    rows = reader.parquet(*[f"{store}/data/version={v}" for v in values]).where(wanted)
    return rows.drop("version")


def superseded(spark: SparkSession, store: str, by: str) -> DataFrame:
    """(by, version) of all partitions that a later publish has replaced."""
    done = spark.read.parquet(f"{store}/_manifest").select(by, "version")
    newest = done.groupBy(by).agg(F.max("version").alias("version"))
    return done.join(newest, [by, "version"], "left_anti")
