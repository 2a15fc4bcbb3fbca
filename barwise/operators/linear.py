"""Mean-seeded exponential averages split into blocks, so one symbol spreads over many tasks.

``e[i] = (1 - a) * e[i-1] + a * x[i]`` is linear in its state.  Over a block
of rows it is an affine map ``e_out = r^m * e_in + c`` (``r = 1 - a``), and
inside the block ``e_k = r^(k+1) * e_in + a * r^k * sum_{j<=k} r^(-j) * x_j``.
So the work splits into:

1. a global row index per symbol from per-day row counts (a running sum over
   one row per symbol-day) and a row number within each day;
2. the seed, the mean of the first ``n`` values, from rows with index < n;
3. window sums over ``(symbol, block)`` of 64 rows: the only pass over all
   rows, partitioned by block, so a heavily traded symbol is split;
4. a sequential scan over block summaries only (one row per 64 bars) to get
   each block's entering state;
5. a join of rows to their block's entering state.

Blocks hold at most 64 rows, so ``r^-j`` stays far from overflow for every
period of 2 or more.  Rows whose value is null are skipped: they get null
and do not advance the state.  Results equal the sequential recurrence up to
floating-point rounding (about 1e-13 relative).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK = 64


def _chunk(order_col: Column, order_type: T.DataType) -> Column:
    """Day of a timestamp order, month of a date order: the unit of row counting."""
    if isinstance(order_type, T.DateType):
        return F.trunc(order_col, "month")
    return F.to_date(order_col)


def _indexed(df: DataFrame, base: str, key: str, order: str) -> DataFrame:
    """Valid rows (``base`` not null) with ``_i``: their 0-based position in the symbol's series."""
    chunk = _chunk(F.col(order), df.schema[order].dataType)
    valid = df.filter(F.col(base).isNotNull()).withColumn("_chunk", chunk)
    counts = valid.groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(key, "_chunk").orderBy(order)
    numbered = valid.withColumn("_rn", F.row_number().over(within))
    return numbered.join(offsets, [key, "_chunk"], "inner").withColumn(
        "_i", (F.col("_offset") + F.col("_rn") - 1).cast("long")
    ).drop("_rn", "_offset", "_chunk")


def _block_scan(summaries: DataFrame, key: str) -> DataFrame:
    """Entering state of every block from the seed and the blocks' affine maps, per symbol."""
    schema = T.StructType([
        T.StructField(key, summaries.schema[key].dataType),
        T.StructField("_block", T.LongType()),
        T.StructField("_e_in", T.DoubleType()),
    ])

    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_block")
        state = float(pdf["_seed"].iloc[0])
        ins = np.empty(len(pdf))
        for j, (ratio, const) in enumerate(zip(pdf["_ratio"].to_numpy(), pdf["_const"].to_numpy())):
            ins[j] = state
            state = ratio * state + const
        return pd.DataFrame({key: pdf[key].to_numpy(), "_block": pdf["_block"].to_numpy(), "_e_in": ins})

    return summaries.groupBy(key).applyInPandas(scan, schema)


def seeded_average_blocks(
    df: DataFrame, base: str, target: str, period: int, alpha: float, key: str = "symbol", order: str = "ts"
) -> DataFrame:
    """Add ``target``: the mean-seeded exponential average of ``base`` per ``key`` in ``order``.

    0 before the ``period``-th value, the mean of the first ``period`` values
    at it, then ``(1 - alpha) * prev + alpha * x``; null where ``base`` is
    null.  A series shorter than ``period`` is all 0.
    """
    if period < 2 or not 0 < alpha < 1:
        raise ValueError("block evaluation needs period >= 2 and 0 < alpha < 1")
    r = 1.0 - alpha
    rows = _indexed(df, base, key, order)
    n = int(period)
    seeds = (
        rows.filter(F.col("_i") < n)
        .groupBy(key)
        .agg(F.avg(base).alias("_seed"), F.count(F.lit(1)).alias("_cnt"))
        .filter(F.col("_cnt") == n)
        .select(key, "_seed")
    )
    tail = rows.filter(F.col("_i") >= n).withColumn("_block", F.floor((F.col("_i") - n) / BLOCK).cast("long"))
    tail = tail.withColumn("_k", (F.col("_i") - n - F.col("_block") * BLOCK).cast("int"))
    w = Window.partitionBy(key, "_block").orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)
    scaled = F.col(base) * F.pow(F.lit(r), -F.col("_k"))
    tail = tail.withColumn("_c", F.lit(alpha) * F.pow(F.lit(r), F.col("_k")) * F.sum(scaled).over(w))
    summaries = (
        tail.groupBy(key, "_block")
        .agg(F.max_by("_c", "_k").alias("_const"), (F.max("_k") + 1).alias("_m"))
        .withColumn("_ratio", F.pow(F.lit(r), F.col("_m")))
        .join(seeds, key, "inner")
    )
    entering = _block_scan(summaries, key)
    tail_values = tail.join(entering, [key, "_block"], "inner").withColumn(
        target, F.pow(F.lit(r), F.col("_k") + 1) * F.col("_e_in") + F.col("_c")
    )
    head = rows.filter(F.col("_i") < n).join(seeds, key, "left").withColumn(
        target, F.when((F.col("_i") == n - 1) & F.col("_seed").isNotNull(), F.col("_seed")).otherwise(F.lit(0.0))
    )
    cols = df.columns
    valid = head.select(*cols, target).unionByName(tail_values.select(*cols, target))
    missing = df.filter(F.col(base).isNull()).withColumn(target, F.lit(None).cast("double"))
    return valid.unionByName(missing.select(*cols, target))
