"""Multi-timeframe SuperTrend as known at each base bar's close.

For a higher timeframe, the bucket holding a base bar is still open when that
bar closes.  Its value is therefore provisional: one SuperTrend step from the
state after the previous bucket, using the bucket's running high, running low
and the current close.  The state is committed only when the bucket changes.
Joining each bar to its finished bucket would look into the future, and
joining to the previous bucket would be stale.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from barwise.operators.indicators import per_symbol
from barwise.operators.recurrences import ProvisionalTrends

DEFAULT_MINUTES = (5, 15, 30)


def trend_columns(minutes=DEFAULT_MINUTES) -> list[T.StructField]:
    fields = []
    for m in minutes:
        fields.append(T.StructField(f"st_{m}", T.DoubleType()))
        fields.append(T.StructField(f"trend_{m}", T.StringType()))
    return fields


def provisional_trends(minutes, period: int, multiplier: float) -> Callable[[pd.DataFrame], dict]:
    """A function that gives line and direction per timeframe for the next bars of one symbol."""
    trackers = {m: ProvisionalTrends(period, multiplier) for m in minutes}

    def compute(pdf: pd.DataFrame) -> dict:
        out = {}
        minute = pdf["ts"].to_numpy().astype("datetime64[m]").astype("int64")
        prices = [pdf[c].to_numpy(dtype="float64") for c in ("high", "low", "close")]
        for m, tracker in trackers.items():
            out[f"st_{m}"], out[f"trend_{m}"], _ = tracker(minute // m, *prices)
        return out

    return compute


def multi_timeframe_trend(
    bars: DataFrame, minutes=DEFAULT_MINUTES, period: int = 14, multiplier: float = 2.0
) -> DataFrame:
    """Add ``st_<m>`` and ``trend_<m>`` (up, down or null) for each timeframe ``m``.

    The base bars must be clean and regular (one row per bar); for the base
    timeframe itself each bucket holds one bar, so the value is the ordinary
    SuperTrend.
    """
    src = bars.select("symbol", "ts", "session", "high", "low", "close")

    return per_symbol(src, "symbol", "ts", trend_columns(minutes), lambda: provisional_trends(minutes, period, multiplier))
