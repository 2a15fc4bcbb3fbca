"""Technical indicators over bar series, per symbol, across sessions.

Frames count rows, not time.  Rolling statistics and true range are window
functions evaluated in the JVM.  The path-dependent ones (exponential
averages, ATR, SuperTrend) read each symbol's rows in order, batch by batch,
through the classes of ``barwise.operators.recurrences``.

One task reads a symbol's de-duplicated bar history, which grows with calendar
time (75 five-minute bars a day), not with the size of the raw tables, and it
holds one batch at a time.  Select only the needed columns before these
operators; filter dates *after* them, since the seed depends on the start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.operators import recurrences as R


def by_symbol(key: str = "symbol", order: str = "ts") -> Window:
    return Window.partitionBy(key).orderBy(order)


def sma(df: DataFrame, base: str = "close", target: str = "sma", period: int = 14, key: str = "symbol", order: str = "ts") -> DataFrame:
    """Mean of the last ``period`` rows; 0 until the frame holds ``period`` non-null values."""
    frame = by_symbol(key, order).rowsBetween(1 - period, 0)
    full = F.count(base).over(frame) == period
    return df.withColumn(target, F.when(full, F.avg(base).over(frame)).otherwise(F.lit(0.0)))


def rolling_stddev(df: DataFrame, base: str = "close", target: str = "stddev", period: int = 14, key: str = "symbol", order: str = "ts") -> DataFrame:
    """Sample deviation (divisor n - 1) of the last ``period`` rows; 0 until the frame is full."""
    frame = by_symbol(key, order).rowsBetween(1 - period, 0)
    full = F.count(base).over(frame) == period
    return df.withColumn(
        target, F.when(full, F.coalesce(F.stddev_samp(base).over(frame), F.lit(0.0))).otherwise(F.lit(0.0))
    )


def true_range(bars: DataFrame, target: str = "tr", key: str = "symbol", order: str = "ts") -> DataFrame:
    """Largest of high - low and the two gaps from the previous close; the first bar is high - low.

    ``greatest`` skips the null gaps of a symbol's first bar.
    """
    prev = F.lag("close").over(by_symbol(key, order))
    tr = F.greatest(
        F.col("high") - F.col("low"), F.abs(F.col("high") - prev), F.abs(F.col("low") - prev)
    )
    return bars.withColumn(target, tr)


def per_symbol(
    df: DataFrame, key: str | list[str], order: str | list[str], new_fields: list[T.StructField], start: Callable[[], Callable[[pd.DataFrame], dict]]
) -> DataFrame:
    """Adds columns that depend on a symbol's earlier rows, read in ``order`` one Arrow batch at a time.

    ``start()`` gives a fresh function for each symbol.  It takes the next rows,
    returns the new columns and remembers what later rows need, so memory
    doesn't grow with a symbol's history.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        step = start()
        for pdf in batches:
            yield pdf.assign(**step(pdf))

    schema = T.StructType(list(df.schema.fields) + new_fields)
    # Spark keeps this order, as it begins with the grouping key.
    keys, orders = ([c] if isinstance(c, str) else c for c in (key, order))
    return df.repartition(*keys).sortWithinPartitions(*keys, *orders).groupBy(*keys).applyInPandas(run, schema)


def _seeded(df: DataFrame, base: str, target: str, period: int, alpha: float, key: str, order: str, method: str = "sequential") -> DataFrame:
    if method == "blocks":
        from barwise.operators.linear import seeded_average_blocks

        return seeded_average_blocks(df, base, target, period, alpha, key, order)

    def start():
        average = R.SeededAverage(period, alpha)
        return lambda pdf: {target: average(_floats(pdf, base))}

    return per_symbol(df, key, order, [T.StructField(target, T.DoubleType())], start)


def ema(df: DataFrame, base: str = "close", target: str = "ema", period: int = 14, key: str = "symbol", order: str = "ts", method: str = "sequential") -> DataFrame:
    """Mean-seeded exponential average, alpha = 2 / (period + 1).

    ``method="sequential"`` runs one ordered pass per symbol (one shuffle);
    ``method="blocks"`` splits each symbol into 64-row blocks and scans only
    block summaries per symbol, for series too long or too hot for one task.
    """
    return _seeded(df, base, target, period, R.ema_alpha(period), key, order, method)


def wilder_average(df: DataFrame, base: str = "close", target: str = "wilder", period: int = 14, key: str = "symbol", order: str = "ts", method: str = "sequential") -> DataFrame:
    """Mean-seeded Wilder average, alpha = 1 / period (``method`` as for :func:`ema`)."""
    return _seeded(df, base, target, period, R.wilder_alpha(period), key, order, method)


def _floats(pdf: pd.DataFrame, col: str) -> np.ndarray:
    return pdf[col].to_numpy(dtype="float64", na_value=np.nan)


def atr(bars: DataFrame, period: int = 14, key: str = "symbol", order: str = "ts", method: str = "sequential") -> DataFrame:
    """True range ``tr`` and its Wilder average ``atr``; an existing ``tr`` column is reused.

    With ``method="blocks"`` the true range comes from a window and the
    average from the block evaluation (see :func:`ema`).
    """
    has_tr = "tr" in bars.columns
    if method == "blocks":
        with_tr = bars if has_tr else true_range(bars, "tr", key, order)
        return _seeded(with_tr, "tr", "atr", period, R.wilder_alpha(period), key, order, "blocks")
    fields = [T.StructField("atr", T.DoubleType())] if has_tr else [
        T.StructField("tr", T.DoubleType()), T.StructField("atr", T.DoubleType())
    ]

    def start():
        step = R.AverageTrueRange(period)

        def compute(pdf: pd.DataFrame) -> dict:
            found = step(*(_floats(pdf, c) for c in ("high", "low", "close")), _floats(pdf, "tr") if has_tr else None)
            return {"atr": found["atr"]} if has_tr else found

        return compute

    return per_symbol(bars, key, order, fields, start)


def supertrend(bars: DataFrame, period: int = 14, multiplier: float = 2.0, key: str = "symbol", order: str = "ts") -> DataFrame:
    """ATR bands, SuperTrend line and direction in one ordered pass per symbol.

    Adds ``tr``, ``atr``, ``upper``, ``lower``, ``st`` and ``direction``
    (``up``, ``down`` or null while the line is not positive).
    """
    fields = [
        T.StructField("tr", T.DoubleType()),
        T.StructField("atr", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("st", T.DoubleType()),
        T.StructField("direction", T.StringType()),
    ]
    src = bars.drop(*[f.name for f in fields if f.name in bars.columns])

    def start():
        step = R.SuperTrend(period, multiplier)
        return lambda pdf: step(*(_floats(pdf, c) for c in ("high", "low", "close")))

    return per_symbol(src, key, order, fields, start)
