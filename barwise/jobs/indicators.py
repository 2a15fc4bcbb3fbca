"""Indicator jobs over clean five-minute bars of the stored ``bar_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.operators import context as C
from barwise.operators import indicators as I
from barwise.operators import trend as TR
from barwise.session import materialize
from barwise.sources.bar_store import clean_bars


def sma(spark: SparkSession, root: str, period: int = 14) -> DataFrame:
    """Simple moving average of close over the last 14 bars of each symbol."""
    bars = clean_bars(spark, root).select("symbol", "ts", "close")
    return I.sma(bars, "close", "sma", period)


def rolling_stddev(spark: SparkSession, root: str, period: int = 14) -> DataFrame:
    """Sample deviation of close over the last 14 bars of each symbol."""
    bars = clean_bars(spark, root).select("symbol", "ts", "close")
    return I.rolling_stddev(bars, "close", "stddev", period)


def ema(spark: SparkSession, root: str, period: int = 14) -> DataFrame:
    """Mean-seeded exponential average of close, alpha 2/(n+1)."""
    bars = clean_bars(spark, root).select("symbol", "ts", "close")
    return I.ema(bars, "close", "ema", period)


def wilder_average(spark: SparkSession, root: str, period: int = 14) -> DataFrame:
    """Mean-seeded Wilder average of close, alpha 1/n."""
    bars = clean_bars(spark, root).select("symbol", "ts", "close")
    return I.wilder_average(bars, "close", "wilder", period)


def true_range(spark: SparkSession, root: str) -> DataFrame:
    """True range of every clean bar against its symbol's previous close."""
    bars = clean_bars(spark, root).select("symbol", "ts", "high", "low", "close")
    return I.true_range(bars)


def atr(spark: SparkSession, root: str, period: int = 14) -> DataFrame:
    """Wilder-smoothed average true range over 14 bars."""
    bars = clean_bars(spark, root).select("symbol", "ts", "high", "low", "close")
    return I.atr(bars, period).select("symbol", "ts", "tr", "atr")


def supertrend(spark: SparkSession, root: str, period: int = 14, multiplier: float = 2.0) -> DataFrame:
    """SuperTrend bands, line and direction, period 14 and multiplier 2."""
    bars = clean_bars(spark, root).select("symbol", "ts", "high", "low", "close")
    return I.supertrend(bars, period, multiplier).select("symbol", "ts", "upper", "lower", "st", "direction")


def prior_day_context(spark: SparkSession, root: str, period: int = 14) -> DataFrame:
    """Previous session's close and daily ATR for every symbol-session."""
    return C.prior_day_context(clean_bars(spark, root), period=period)


def session_true_range(spark: SparkSession, root: str) -> DataFrame:
    """Session high, low and true range so far at each bar."""
    bars = materialize(clean_bars(spark, root), "clean_bars")
    ctx = C.prior_day_context(bars)
    return C.session_true_range(bars, ctx).select(
        "symbol", "ts", "session", "session_high", "session_low", "prior_close", "session_tr"
    )


def atr_consumed_gate(spark: SparkSession, root: str, fraction: float = 0.75) -> DataFrame:
    """Whether each bar's session true range is still within 75% of the prior ATR."""
    bars = materialize(clean_bars(spark, root), "clean_bars")
    ctx = C.prior_day_context(bars)
    gated = C.atr_consumed_gate(C.session_true_range(bars, ctx), fraction)
    return gated.select("symbol", "ts", "session_tr", "prior_atr", "allowed")


def multi_timeframe_trend(spark: SparkSession, root: str) -> DataFrame:
    """Five-, 15- and 30-minute SuperTrend directions as known at each bar's close."""
    return TR.multi_timeframe_trend(clean_bars(spark, root))
