"""Session context for intraday decisions: the prior session's close and ATR,
and the session's true range so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.operators import bars as B
from barwise.operators import indicators as I


def daily_atr(daily: DataFrame, period: int = 14) -> DataFrame:
    """Daily bars with ``tr`` and Wilder ``atr`` over sessions; ``atr`` is null until seeded."""
    src = daily.select("symbol", "session", "open", "high", "low", "close")
    with_atr = I.atr(src, period, order="session")
    rn = F.row_number().over(Window.partitionBy("symbol").orderBy("session"))
    return with_atr.withColumn("atr", F.when(rn >= period, F.col("atr")))


def prior_day_context(bars: DataFrame, daily: DataFrame | None = None, period: int = 14) -> DataFrame:
    """Per (symbol, session): the latest earlier session with a daily bar, its close and daily ATR.

    All three are null if there is none.  ``daily`` is a daily feed of its own
    (symbol, session, open, high, low, close), usually longer than the history of
    ``bars``; the two need not have the same days.  Without it, the daily bars are
    built from ``bars``: every intraday session is then itself a daily row, and the
    latest earlier one is the symbol's previous row.  Daily tables are small (one row
    per symbol-day).
    """
    if daily is not None:
        return latest_before(bars.select("symbol", "session").distinct(), daily_atr(daily, period))
    daily = daily_atr(B.daily_bars(bars), period)
    w = Window.partitionBy("symbol").orderBy("session")
    return daily.select(
        "symbol",
        "session",
        F.lag("session").over(w).alias("prior_session"),
        F.lag("close").over(w).alias("prior_close"),
        F.lag("atr").over(w).alias("prior_atr"),
    )


def latest_before(sessions: DataFrame, daily: DataFrame) -> DataFrame:
    """``sessions`` with the last row of ``daily`` dated before them, as (prior_session, prior_close, prior_atr).

    Both are put into one sequence per symbol, where a session comes before a
    daily row of the same day, so one sort finds what a join on a range of days
    would.
    """
    facts = F.struct(F.col("session").alias("prior_session"), F.col("close").alias("prior_close"), F.col("atr").alias("prior_atr"))
    rows = sessions.select("symbol", "session", F.lit(False).alias("is_daily")).unionByName(
        daily.select("symbol", "session", F.lit(True).alias("is_daily"), facts.alias("facts")), allowMissingColumns=True
    )
    before = Window.partitionBy("symbol").orderBy("session", "is_daily").rowsBetween(Window.unboundedPreceding, -1)
    known = rows.withColumn("known", F.last("facts", ignorenulls=True).over(before))
    return known.where(~F.col("is_daily")).select("symbol", "session", "known.*")


def session_true_range(bars: DataFrame, context: DataFrame) -> DataFrame:
    """Session high, low and true range so far at each bar, against the prior close.

    The running extremes include the current bar and never look ahead.  The
    gaps to a missing prior close are skipped.
    """
    w = Window.partitionBy("symbol", "session").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    joined = bars.join(context.select("symbol", "session", "prior_close", "prior_atr"), ["symbol", "session"], "left")
    sh = F.max("high").over(w)
    sl = F.min("low").over(w)
    out = joined.withColumn("session_high", sh).withColumn("session_low", sl)
    pc = F.col("prior_close")
    return out.withColumn(
        "session_tr",
        F.greatest(
            F.col("session_high") - F.col("session_low"),
            F.abs(F.col("session_high") - pc),
            F.abs(F.col("session_low") - pc),
        ),
    )


def atr_consumed_gate(with_range: DataFrame, fraction: float = 0.75) -> DataFrame:
    """``allowed`` while the session's true range so far is within ``fraction`` of the prior ATR.

    Equality passes; a missing prior ATR blocks.  The session range never
    falls, so this is a row predicate.
    """
    limit = F.lit(fraction) * F.col("prior_atr")
    return with_range.withColumn(
        "allowed", F.coalesce(F.col("session_tr") <= limit, F.lit(False))
    )
