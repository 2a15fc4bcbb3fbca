"""Opening-range-breakout signals, for every symbol and session at once.

A session's opening range is its first surviving bar, widened by a buffer.
Each bar is judged when it closes (``decision_ts = ts + bar length``).  The
entry is the session's first bar that closes outside the range inside the
entry window; the exit is the first later bar that closes back through the far
side of the range (or, for the trend rules, turns the five-minute trend), or
the first bar judged at or after the square-off time.  There is no re-entry.

Everything is computed in one pass over bars hash-partitioned by
``(symbol, session)``: window aggregates over the whole session give the range
and the entry time, and one grouped aggregate over the same partitioning
picks entry and exit, so no further shuffle is needed.  Sessions spread a
heavily traded symbol over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.phases import DEFAULT_CUTOFFS, Cutoffs
from barwise.functions.prices import round_to_tick
from barwise.functions.times import bar_seconds, interval, seconds_of_day

INTRADAY = "5 mins"
SESSION = ("symbol", "session")


def _whole_session() -> Window:
    return Window.partitionBy(*SESSION)


def with_opening_range(bars: DataFrame, buffer: float = 0.001) -> DataFrame:
    """Add ``first_ts``, ``or_high`` (first bar's high x (1 + buffer)) and ``or_low`` (low x (1 - buffer))."""
    w = _whole_session()
    return (
        bars.withColumn("first_ts", F.min("ts").over(w))
        .withColumn("or_high", F.min_by("high", "ts").over(w) * F.lit(1.0 + buffer))
        .withColumn("or_low", F.min_by("low", "ts").over(w) * F.lit(1.0 - buffer))
    )


def with_range_of(bars: DataFrame, minutes: int, buffer: float = 0.001) -> DataFrame:
    """As :func:`with_opening_range`, from all bars that start less than ``minutes`` after the first; adds ``in_range``."""
    w = _whole_session()
    timed = bars.withColumn("first_ts", F.min("ts").over(w))
    timed = timed.withColumn("in_range", F.col("ts") < F.col("first_ts") + interval(60 * minutes))
    return timed.withColumn("or_high", F.max(F.when(F.col("in_range"), F.col("high"))).over(w) * F.lit(1.0 + buffer)).withColumn(
        "or_low", F.min(F.when(F.col("in_range"), F.col("low"))).over(w) * F.lit(1.0 - buffer)
    )


def opening_range(bars: DataFrame, buffer: float = 0.001) -> DataFrame:
    """One row per (symbol, session): the first bar's time and its widened high and low."""
    return bars.groupBy(*SESSION).agg(
        F.min("ts").alias("first_ts"),
        (F.min_by("high", "ts") * F.lit(1.0 + buffer)).alias("or_high"),
        (F.min_by("low", "ts") * F.lit(1.0 - buffer)).alias("or_low"),
    )


def decision_time(bar_size: str = INTRADAY) -> Column:
    return F.col("ts") + interval(bar_seconds(bar_size))


def _in_entry_window(cutoffs: Cutoffs) -> Column:
    t = seconds_of_day("decision_ts")
    return (t >= cutoffs.seconds("first_decision")) & (t < cutoffs.seconds("entry_end"))


def _breakout_side() -> Column:
    return F.when(F.col("close") > F.col("or_high"), "BUY").when(F.col("close") < F.col("or_low"), "SELL")


def _trend_side(minutes) -> Column:
    up = F.lit(True)
    down = F.lit(True)
    for m in minutes:
        up = up & (F.col(f"trend_{m}") == "up")
        down = down & (F.col(f"trend_{m}") == "down")
    return (
        F.when((F.col("close") > F.col("or_high")) & F.coalesce(up, F.lit(False)), "BUY")
        .when((F.col("close") < F.col("or_low")) & F.coalesce(down, F.lit(False)), "SELL")
    )


def _range_reversal() -> Column:
    return ((F.col("entry_side") == "BUY") & (F.col("close") < F.col("or_low"))) | (
        (F.col("entry_side") == "SELL") & (F.col("close") > F.col("or_high"))
    )


def _trend_reversal(minutes: int = 5) -> Column:
    trend = F.col(f"trend_{minutes}")
    return ((F.col("entry_side") == "BUY") & (trend == "down")) | ((F.col("entry_side") == "SELL") & (trend == "up"))


def _signals(
    ranged: DataFrame,
    candidate_side: Column,
    reversal: Column,
    cutoffs: Cutoffs,
    bar_size: str,
) -> DataFrame:
    """Entry and exit of every session of ``ranged`` (bars with the opening range).

    ``candidate_side`` is BUY, SELL or null per bar (before the entry window
    test); ``reversal`` is the exit test given ``entry_side``.  Returns one row
    per (symbol, session) with an entry.
    """
    w = _whole_session()
    cand_ts = F.when(F.col("_side").isNotNull(), F.col("ts"))
    staged = (
        ranged.withColumn("decision_ts", decision_time(bar_size))
        .withColumn("_side", F.when(_in_entry_window(cutoffs), candidate_side))
        .withColumn("entry_ts", F.min(cand_ts).over(w))
        .withColumn("entry_side", F.min_by("_side", cand_ts).over(w))
    )
    after = F.col("ts") > F.col("entry_ts")
    rev = after & F.coalesce(reversal, F.lit(False))
    timed = after & (seconds_of_day("decision_ts") >= cutoffs.seconds("square_off"))
    exit_ts = F.when(rev | timed, F.col("ts"))
    exit_info = F.struct(
        F.col("ts").alias("exit_ts"),
        F.when(rev, F.lit("reversal")).otherwise(F.lit("time")).alias("exit_reason"),
        F.col("close").alias("exit_close"),
    )
    entry_info = F.struct(
        F.col("ts").alias("entry_ts"),
        F.col("decision_ts").alias("decision_ts"),
        F.col("close").alias("entry_close"),
    )
    return (
        staged.filter(F.col("entry_ts").isNotNull() & (F.col("ts") >= F.col("entry_ts")))
        .groupBy(*SESSION)
        .agg(
            F.first("entry_side").alias("side"),
            F.first("or_high").alias("or_high"),
            F.first("or_low").alias("or_low"),
            F.min_by(entry_info, F.when(F.col("ts") == F.col("entry_ts"), F.col("ts"))).alias("_entry"),
            F.min_by(exit_info, exit_ts).alias("_exit"),
        )
        .select(
            *SESSION,
            "side",
            "_entry.entry_ts",
            "_entry.decision_ts",
            "_entry.entry_close",
            "or_high",
            "or_low",
            "_exit.exit_ts",
            "_exit.exit_reason",
            "_exit.exit_close",
        )
    )


def orb_signals(
    bars: DataFrame,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
    buffer: float = 0.001,
    bar_size: str = INTRADAY,
    range_minutes: int | None = None,
) -> DataFrame:
    """Plain breakout entry and exit per (symbol, session) with an entry.

    The opening range is the session's first bar, or its first ``range_minutes``;
    only later bars can then enter.

    Columns: symbol, session, side, entry_ts, decision_ts, entry_close,
    or_high, or_low, exit_ts, exit_reason (``reversal`` or ``time``; a
    reversal wins on the same bar), exit_close.  Exit columns are null when
    no later bar qualifies.
    """
    if range_minutes is not None:
        side = F.when(~F.col("in_range"), _breakout_side())
        return _signals(with_range_of(bars, range_minutes, buffer), side, _range_reversal(), cutoffs, bar_size)
    return _signals(with_opening_range(bars, buffer), _breakout_side(), _range_reversal(), cutoffs, bar_size)


def orb_breakouts(bars: DataFrame, cutoffs: Cutoffs = DEFAULT_CUTOFFS, buffer: float = 0.001, bar_size: str = INTRADAY) -> DataFrame:
    """First close outside the opening range per (symbol, session) inside the entry window."""
    ranged = with_opening_range(bars, buffer).withColumn("decision_ts", decision_time(bar_size))
    side = F.when(_in_entry_window(cutoffs), _breakout_side())
    cands = ranged.withColumn("side", side).filter(F.col("side").isNotNull())
    first = F.struct("ts", "decision_ts", "side", "close", "or_high", "or_low")
    return (
        cands.groupBy(*SESSION)
        .agg(F.min_by(first, "ts").alias("_b"))
        .select(*SESSION, "_b.ts", "_b.decision_ts", "_b.side", "_b.close", "_b.or_high", "_b.or_low")
    )


def with_stops(
    signals: DataFrame,
    context: DataFrame,
    quantity: int = 75,
    tick: float = 0.05,
) -> DataFrame:
    """Attach the prior session's ATR, a fixed quantity and a tick-rounded stop.

    The stop sits one prior ATR beyond the far side of the range: below the
    low for a BUY, above the high for a SELL.  Sessions without a seeded prior
    ATR give no entry.  ``context`` has one row per (symbol, session).
    """
    ctx = context.select(*SESSION, "prior_atr").filter(F.col("prior_atr").isNotNull())
    raw_stop = F.when(F.col("side") == "BUY", F.col("or_low") - F.col("prior_atr")).otherwise(
        F.col("or_high") + F.col("prior_atr")
    )
    return (
        signals.join(ctx, list(SESSION), "inner")
        .withColumn("quantity", F.lit(int(quantity)).cast("bigint"))
        .withColumn("stop", round_to_tick(raw_stop, tick))
    )


def trend_signals(
    bars: DataFrame,
    minutes=(5, 15, 30),
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
    buffer: float = 0.001,
    bar_size: str = INTRADAY,
    gate: str = "allowed",
) -> DataFrame:
    """Trend-filtered breakout entry and exit per (symbol, session).

    ``bars`` carries ``trend_<m>`` for every timeframe and the boolean ``gate``
    column (the ATR-consumed test).  An entry needs a breakout inside the
    entry window, every timeframe agreeing with its side, and the gate open;
    a breakout refused by either test can qualify later.  The exit is the
    first later bar whose five-minute trend opposes the side, else the
    square-off bar.
    """
    side = F.when(F.coalesce(F.col(gate), F.lit(False)), _trend_side(minutes))
    return _signals(with_opening_range(bars, buffer), side, _trend_reversal(minutes[0]), cutoffs, bar_size)


def entry_orders(entries: DataFrame) -> DataFrame:
    """Order intents for entries: a market parent with an opposite stop.

    The parent id is derived from the entry (symbol, session) so reruns give
    the same ids; ids step by three so the child can take parent + 1.
    """
    return entries.select(
        F.lit("SIGNAL").alias("account"),
        (F.pmod(F.xxhash64("symbol", "session"), F.lit(1 << 60)) * 3).alias("parent_id"),
        "symbol",
        F.col("entry_ts").alias("ts"),
        F.col("side").alias("action"),
        F.col("quantity").cast("double").alias("quantity"),
        F.lit(None).cast("double").alias("limit_price"),
        F.lit(None).cast("double").alias("target1"),
        F.lit(None).cast("double").alias("target2"),
        F.col("stop").alias("stop_price"),
        F.lit(None).cast("double").alias("trigger_price"),
        F.lit(None).cast("double").alias("adjusted_stop_price"),
    )


def exit_orders(signals: DataFrame) -> DataFrame:
    """Opposite market order for every entry with an exit."""
    return signals.filter(F.col("exit_ts").isNotNull()).select(
        "symbol",
        "session",
        F.col("exit_ts").alias("ts"),
        F.when(F.col("side") == "BUY", "SELL").otherwise("BUY").alias("action"),
        F.lit("MKT").alias("order_type"),
        F.col("quantity").cast("double").alias("quantity"),
        "exit_reason",
    )


def with_flat_exits(
    signals: DataFrame,
    bars: DataFrame,
    positions: DataFrame,
    account: str | None = None,
    bar_size: str = INTRADAY,
) -> DataFrame:
    """Let a reported flat position end an entry before its bar-based exit.

    A position report for the entry's symbol (and ``account`` when given)
    saying 0, made after the entry was judged and on the same day, ends the
    entry at the first later bar judged at or after the report: reason
    ``flat``, which takes precedence over ``reversal`` and ``time`` on the
    same bar.  No closing order is needed for it.  Reports are matched on
    (symbol, session) and bars on (symbol, session), so both joins stay keyed
    by session.
    """
    flat = positions.filter(F.col("position") == 0)
    if account is not None:
        flat = flat.filter(F.col("account") == account)
    flat = flat.select("symbol", F.to_date("ts").alias("session"), F.col("ts").alias("report_ts"))
    entries = signals.select(*SESSION, "entry_ts", F.col("decision_ts").alias("_entry_decision"))
    first_flat = (
        entries.join(flat, list(SESSION), "inner")
        .filter(F.col("report_ts") > F.col("_entry_decision"))
        .groupBy(*SESSION)
        .agg(F.min("report_ts").alias("flat_ts"), F.first("entry_ts").alias("entry_ts"))
    )
    judged = bars.select(*SESSION, "ts", "close").withColumn("decision_ts", decision_time(bar_size))
    flat_bar = (
        judged.join(first_flat, list(SESSION), "inner")
        .filter((F.col("ts") > F.col("entry_ts")) & (F.col("decision_ts") >= F.col("flat_ts")))
        .groupBy(*SESSION)
        .agg(F.min_by(F.struct(F.col("ts").alias("flat_exit_ts"), F.col("close").alias("flat_close")), "ts").alias("_f"))
        .select(*SESSION, "_f.flat_exit_ts", "_f.flat_close")
    )
    use_flat = F.col("flat_exit_ts").isNotNull() & (F.col("exit_ts").isNull() | (F.col("flat_exit_ts") <= F.col("exit_ts")))
    out = signals.join(flat_bar, list(SESSION), "left")
    return (
        out.withColumn("exit_reason", F.when(use_flat, F.lit("flat")).otherwise(F.col("exit_reason")))
        .withColumn("exit_close", F.when(use_flat, F.col("flat_close")).otherwise(F.col("exit_close")))
        .withColumn("exit_ts", F.when(use_flat, F.col("flat_exit_ts")).otherwise(F.col("exit_ts")))
        .drop("flat_exit_ts", "flat_close")
    )
