"""Signal jobs over clean five-minute bars of the stored ``bar_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.phases import session_phase
from barwise.functions.prices import round_to_tick as tick_round
from barwise.operators import context as C
from barwise.operators import signals as S
from barwise.operators import trend as TR
from barwise.session import materialize
from barwise.sources.bar_store import clean_bars
from barwise.sources.tables import read_table

TREND_MINUTES = (5, 15, 30)


def opening_range(spark: SparkSession, root: str, buffer: float = 0.001) -> DataFrame:
    """Opening range of every symbol-session from its first surviving bar, widened by 0.1%."""
    return S.opening_range(clean_bars(spark, root), buffer)


def orb_breakouts(spark: SparkSession, root: str) -> DataFrame:
    """First close outside the opening range per symbol-session before the entry cut-off."""
    return S.orb_breakouts(clean_bars(spark, root))


def shared_clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars computed once and stored, for jobs that use them in more than one branch."""
    return materialize(clean_bars(spark, root), "clean_bars")


def plain_signals(spark: SparkSession, root: str) -> DataFrame:
    """Plain breakout entries with stops and their exits (entries need a seeded prior ATR)."""
    bars = shared_clean(spark, root)
    return S.with_stops(S.orb_signals(bars), C.prior_day_context(bars))


def orb_entries(spark: SparkSession, root: str) -> DataFrame:
    """Breakout entries with quantity 75 and a stop one prior-day ATR beyond the range."""
    return plain_signals(spark, root).select(
        "symbol", "session", F.col("entry_ts").alias("ts"), "side", F.col("entry_close").alias("close"),
        "prior_atr", "quantity", "stop",
    )


def orb_exits(spark: SparkSession, root: str) -> DataFrame:
    """Exit of each plain breakout entry: reversal through the far side, else the square-off bar."""
    return S.orb_signals(clean_bars(spark, root)).select(
        "symbol", "session", "side", "entry_ts", "exit_ts", "exit_reason", "exit_close"
    )


def gated_trend_bars(bars: DataFrame, context: DataFrame, minutes=TREND_MINUTES, fraction: float = 0.75) -> DataFrame:
    """Bars with provisional multi-timeframe trends, session true range, prior ATR and the gate."""
    trend = TR.multi_timeframe_trend(bars, minutes)
    return C.atr_consumed_gate(C.session_true_range(trend, context), fraction)


def trend_signal_table(bars: DataFrame, context: DataFrame | None = None) -> DataFrame:
    """Trend-filtered, ATR-gated entries with stops and exits from clean bars; ``context`` is worked out if not given."""
    if context is None:
        context = materialize(C.prior_day_context(bars), "prior_day_context")
    return S.with_stops(S.trend_signals(gated_trend_bars(bars, context), TREND_MINUTES), context)


def trend_signals(spark: SparkSession, root: str) -> DataFrame:
    """Trend-filtered, ATR-gated breakout entries with stops and their exits."""
    return trend_signal_table(shared_clean(spark, root))


def orb_trend_entries(spark: SparkSession, root: str) -> DataFrame:
    """First gated breakout with all three trends agreeing, with quantity and stop."""
    return trend_signals(spark, root).select(
        "symbol", "session", F.col("entry_ts").alias("ts"), "side", F.col("entry_close").alias("close"),
        "or_high", "or_low", "prior_atr", "quantity", "stop",
    )


def orb_trend_exits(spark: SparkSession, root: str) -> DataFrame:
    """Exit of each trend entry on the first opposite five-minute trend, else the square-off bar."""
    return trend_signals(spark, root).select(
        "symbol", "session", "side", "entry_ts", "exit_ts", "exit_reason", "exit_close"
    )


def orb_trend_exits_with_positions(spark: SparkSession, root: str) -> DataFrame:
    """Exits of trend entries where a later flat position report also ends the entry."""
    bars = shared_clean(spark, root)
    signals = S.with_flat_exits(trend_signal_table(bars), bars, read_table(spark, root, "positions"))
    return signals.select("symbol", "session", "side", "entry_ts", "exit_ts", "exit_reason", "exit_close")


def label_session_phase(spark: SparkSession, root: str) -> DataFrame:
    """Trading phase of every clean bar's decision time."""
    bars = clean_bars(spark, root).withColumn("decision_ts", S.decision_time())
    return bars.select("symbol", "ts", "decision_ts", session_phase("decision_ts").alias("phase"))


def round_to_tick(spark: SparkSession, root: str, tick: float = 0.05) -> DataFrame:
    """Every order request's limit price snapped to the tick grid, halves to even."""
    intents = read_table(spark, root, "intents")
    return intents.select("parent_id", "limit_price", tick_round("limit_price", tick).alias("limit_tick"))


def orb_exits_with_positions(spark: SparkSession, root: str) -> DataFrame:
    """Exits of plain breakout entries where a later flat position report also ends the entry."""
    bars = shared_clean(spark, root)
    signals = S.with_flat_exits(S.orb_signals(bars), bars, read_table(spark, root, "positions"))
    return signals.select("symbol", "session", "side", "entry_ts", "exit_ts", "exit_reason", "exit_close")
