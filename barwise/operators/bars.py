"""Bar series: from raw history replies to clean, typed, resampled bars.

A history request (``symbol``, ``fetched_at``) returns every bar of its
look-back, so the same bar recurs across overlapping requests and the newest
request holds the truth.  All operators here work on every symbol at once and
key bars by ``(symbol, ts)`` with ``ts`` the bar start in exchange time.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.times import (
    ALL_FORMATS,
    DATETIME_FORMATS,
    bar_seconds,
    bucket_start,
    floor_to_step,
    clock,
    interval,
    parse_bar_time,
    time_shape,
    seconds_of_day,
)
from barwise.operators.calendar import in_trading_hours

PRICE_COLS = ("open", "high", "low", "close")
OHLCV = ("open", "high", "low", "close", "volume")
INTRADAY = "5 mins"


def with_ts(records: DataFrame, column: str = "date", formats=ALL_FORMATS, name: str = "ts") -> DataFrame:
    """Add ``name``: the mixed-format time text of ``column`` parsed once per row.

    The value is produced by a one-element generator, so filters on it that
    Catalyst pushes towards the scan (a look-back window, time of day) refer
    to the computed column instead of repeating the parse expression in
    every predicate.
    """
    shaped = records.select("*", time_shape(column).alias("_shape"))
    parsed = shaped.select("*", F.explode(F.array(parse_bar_time(column, formats, "_shape"))).alias(name))
    return parsed.drop("_shape")


def parse_times(records: DataFrame, column: str = "date", formats=ALL_FORMATS) -> DataFrame:
    """Add ``ts`` parsed from the mixed-format ``column`` and ``ts_ok`` (parse succeeded)."""
    return with_ts(records, column, formats).withColumn("ts_ok", F.col("ts").isNotNull())


def _newest(df: DataFrame, keys: list[str], values: tuple[str, ...]) -> DataFrame:
    """Row with the latest ``fetched_at`` per key; ties go to the largest values.

    ``max`` over a struct led by ``fetched_at`` is an ordinary aggregate, so it
    is combined map-side before the shuffle; identical repeats collapse for
    free.
    """
    packed = F.struct(F.col("fetched_at"), *[F.col(c) for c in values])
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias("_newest"))
        .select(*keys, *[F.col(f"_newest.{c}").alias(c) for c in values], F.col("_newest.fetched_at").alias("fetched_at"))
    )


def bars_from_records(records: DataFrame, formats=ALL_FORMATS) -> DataFrame:
    """One typed bar per (symbol, bar_size, ts), taken from the newest reply.

    Rows whose time text does not parse are dropped.  Values stay as stored:
    zero, null or negative volume, null open and a still-forming bar included.
    """
    parsed = with_ts(records, "date", formats).filter(F.col("ts").isNotNull())
    return _newest(parsed, ["symbol", "bar_size", "ts"], OHLCV).select(
        "symbol", "bar_size", "ts", *OHLCV, "fetched_at"
    )


def newest_bars(records: DataFrame, bar_size: str = INTRADAY, formats=DATETIME_FORMATS) -> DataFrame:
    """Newest version of every bar of one bar size: (symbol, ts, OHLCV, fetched_at).

    The bar-size filter runs before parsing and reaches the Parquet scan.
    """
    return bars_from_records(records.filter(F.col("bar_size") == bar_size), formats).drop("bar_size")


def drop_zero_volume(bars: DataFrame) -> DataFrame:
    """Remove bars whose volume is exactly 0; null and negative volumes stay."""
    return bars.filter(~F.col("volume").eqNullSafe(0))


def closed_bars(bars: DataFrame, bar_size: str = INTRADAY, as_of: str | Column = "fetched_at") -> DataFrame:
    """Remove bars still forming at ``as_of``: keep ``ts + bar length <= as_of``.

    Whole timestamps are compared.  ``as_of`` is a column name (the fetch time
    by default) or a column expression such as a literal timestamp.
    """
    limit = F.col(as_of) if isinstance(as_of, str) else as_of
    return bars.filter(F.col("ts") + interval(bar_seconds(bar_size)) <= limit)


def drop_missing_prices(bars: DataFrame) -> DataFrame:
    """Remove bars with any null price."""
    cond = F.lit(True)
    for c in PRICE_COLS:
        cond = cond & F.col(c).isNotNull()
    return bars.filter(cond)


def session_bars(bars: DataFrame, day=None) -> DataFrame:
    """Label each bar with its trading day ``session`` (date of ``ts``); optionally keep one day."""
    out = bars.withColumn("session", F.to_date("ts"))
    if day is not None:
        start = F.lit(str(day)).cast("date")
        out = out.filter((F.col("ts") >= start.cast("timestamp_ntz")) & (F.col("ts") < F.date_add(start, 1).cast("timestamp_ntz")))
    return out


def clean_bars(records: DataFrame, bar_size: str = INTRADAY) -> DataFrame:
    """Clean bars ready for indicators and signals.

    Newest version of each bar, closed at fetch time, non-zero volume and all
    prices present, labelled with its session.  Columns: symbol, ts, session,
    open, high, low, close, volume.
    """
    bars = newest_bars(records, bar_size)
    bars = closed_bars(bars, bar_size)
    bars = drop_missing_prices(drop_zero_volume(bars))
    return session_bars(bars).select("symbol", "ts", "session", *OHLCV)


def bar_history(
    bars: DataFrame,
    end: str,
    lookback_days: int = 45,
    regular_hours: bool = True,
    open_time: str = "09:15",
    close_time: str = "15:30",
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Look-back slice ``end - lookback <= ts < end``, optionally regular hours only.

    Regular hours are from ``open_time`` to ``close_time`` for all symbols, or each
    symbol's own where a ``calendar`` is given (see
    :func:`barwise.operators.calendar.trading_days`): holidays then have no bars.

    Both bounds are plain comparisons on ``ts``, so they reach a Parquet scan of
    stored bars.
    """
    end_ts = F.lit(end).cast("timestamp_ntz")
    out = bars.filter((F.col("ts") >= end_ts - F.expr(f"INTERVAL {int(lookback_days)} DAYS")) & (F.col("ts") < end_ts))
    if regular_hours and calendar is not None:
        return in_trading_hours(out, calendar)
    if regular_hours:
        t = seconds_of_day("ts")
        out = out.filter((t >= clock(open_time)) & (t < clock(close_time)))
    return out


def _ohlcv_agg(order: str = "ts") -> list[Column]:
    return [
        F.min_by("open", order).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", order).alias("close"),
        F.sum("volume").alias("volume"),
    ]


def resample_bars(bars: DataFrame, minutes: int) -> DataFrame:
    """Resample to ``minutes``-long bars labelled by bucket start, aligned to midnight.

    First open, highest high, lowest low, last close and summed volume (nulls
    skipped).  Only buckets holding a bar appear.  The aggregate is keyed by a
    scalar ``ts``, so it runs as a hash aggregate with map-side combining.
    """
    return (
        bars.withColumn("_bucket", bucket_start("ts", minutes * 60))
        .groupBy("symbol", "_bucket")
        .agg(*_ohlcv_agg())
        .withColumnRenamed("_bucket", "ts")
        .select("symbol", "ts", *OHLCV)
    )


def resample_many(bars: DataFrame, minutes=(15, 30)) -> DataFrame:
    """Resample to several bar lengths at once: (symbol, minutes, ts, OHLCV).

    The input is read once; each row is tagged with every target length and
    one aggregate covers all of them.
    """
    lengths = F.array(*[F.lit(int(m)) for m in minutes])
    tagged = bars.select("symbol", "ts", *OHLCV, F.explode(lengths).alias("minutes"))
    start = floor_to_step("ts", F.col("minutes") * 60)
    return (
        tagged.withColumn("_bucket", start)
        .groupBy("symbol", "minutes", "_bucket")
        .agg(*_ohlcv_agg())
        .withColumnRenamed("_bucket", "ts")
        .select("symbol", F.col("minutes").cast("int").alias("minutes"), "ts", *OHLCV)
    )


def daily_bars(bars: DataFrame) -> DataFrame:
    """One bar per (symbol, session): first open, max high, min low, last close, volume, bar count."""
    if "session" not in bars.columns:
        bars = session_bars(bars)
    return bars.groupBy("symbol", "session").agg(*_ohlcv_agg(), F.count(F.lit(1)).alias("bars"))


def latest_bars(bars: DataFrame, n: int = 5, skip: int = 0) -> DataFrame:
    """Last ``n`` bars of every symbol after skipping the newest ``skip``; ``rank`` 0 is the newest kept.

    A ``row_number`` filter on a descending window lets Spark keep only the
    top rows of each symbol per partition before the shuffle.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
    return (
        bars.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= skip + n)
        .filter(F.col("_rn") > skip)
        .withColumn("rank", (F.col("_rn") - 1 - skip).cast("int"))
        .drop("_rn")
    )


def watchlist_bars(bars: DataFrame, watchlist: DataFrame, key: str = "broker_symbol") -> DataFrame:
    """Keep bars of symbols on the watchlist (exact text match); a repeated entry does not repeat bars.

    A left-semi join never multiplies rows.  The watchlist side is distinct
    symbols only; adaptive execution broadcasts it when its measured size is
    under the broadcast limit and sort-merges otherwise.
    """
    symbols = watchlist.select(F.col(key).alias("symbol")).filter(F.col("symbol").isNotNull()).distinct()
    return bars.join(symbols, "symbol", "left_semi")


#: Rows that one task of the quality report takes, about.
REPORT_ROWS = 100_000


def bar_quality_report(records: DataFrame, formats=ALL_FORMATS) -> DataFrame:
    """Per (symbol, bar_size): counts of the raw-bar problems the cleaning steps handle.

    rows, requests (distinct fetch times), bad_dates, zero/null/negative
    volume, null_open, repeated (rows minus distinct rows) and revised_bars
    (parsed bar starts with more than one distinct OHLCV across requests).
    Rows are read once and meet by the hour of their bar, where sorting puts a
    bar's versions side by side, which tells repeats and revisions.  Only counts
    then meet by request, and by symbol.  Both times the number of tasks follows
    the number of rows, so a task's memory stays the same for larger tables.
    """
    tasks = records.count() // REPORT_ROWS + 1
    request, place = ["symbol", "bar_size", "fetched_at"], ["symbol", "bar_size", "_hour"]
    readable = F.col("ts").isNotNull()
    # unreadable times are no bar, so they needn't meet in one task
    hour = F.when(readable, F.date_trunc("hour", "ts").cast("timestamp_ntz")).otherwise(F.col("fetched_at"))
    # ts has the digits of a readable time; rows without them take less room in the shuffle
    layout = F.when(readable, F.translate("date", "0123456789", "dddddddddd")).otherwise(F.col("date"))
    rows = with_ts(records, "date", formats).withColumns({"_hour": hour, "date": layout}).repartition(tasks, *place)

    rest = [c for c in records.columns if c not in (*OHLCV, *place)]
    versions = Window.partitionBy("ts", *place).orderBy(*OHLCV, *rest)
    rows = rows.select(
        "*",
        F.row_number().over(versions).alias("_number"),
        *[F.lag(c).over(versions).alias(f"_before_{c}") for c in (*OHLCV, *rest)],
        *[F.first(c).over(versions).alias(f"_first_{c}") for c in OHLCV],
    )

    def equal(columns, left: str, right: str) -> Column:
        return reduce(and_, [F.col(left + c).eqNullSafe(F.col(right + c)) for c in columns])

    later = F.col("_number") > 1
    same = equal(OHLCV, "", "_before_")
    counts = {
        "rows": F.count(F.lit(1)),
        "bad_dates": F.count_if(~readable),
        "zero_volume": F.count_if(F.col("volume") == 0),
        "null_volume": F.count_if(F.col("volume").isNull()),
        "negative_volume": F.count_if(F.col("volume") < 0),
        "null_open": F.count_if(F.col("open").isNull()),
        "repeated": F.count_if(later & same & equal(rest, "", "_before_")),
        # the row where a bar's second version starts
        "revised_bars": F.count_if(readable & later & ~same & equal(OHLCV, "_before_", "_first_")),
    }
    by_hour = rows.groupBy(*request, "_hour").agg(*[count.alias(name) for name, count in counts.items()])
    by_request = by_hour.repartition(tasks, *request).groupBy(*request).agg(*[F.sum(name).alias(name) for name in counts])
    totals = {name: F.sum(name) for name in counts}
    totals = {"rows": totals.pop("rows"), "requests": F.count(F.lit(1)), **totals}
    return by_request.groupBy("symbol", "bar_size").agg(*[total.cast("bigint").alias(name) for name, total in totals.items()])


def newest_request(records: DataFrame, bar_size: str = INTRADAY) -> DataFrame:
    """Rows of each symbol's newest request (largest ``fetched_at``) of one bar size.

    The newest fetch time per symbol is a small aggregate (one row per
    symbol); rows are matched back to it with a semi-join on
    (symbol, fetched_at), so no task ever holds a symbol's whole raw history.
    """
    rows = records.filter(F.col("bar_size") == bar_size)
    newest = rows.groupBy("symbol").agg(F.max("fetched_at").alias("fetched_at"))
    return rows.join(newest, ["symbol", "fetched_at"], "left_semi")


def snapshot_bars(request_rows: DataFrame, formats=ALL_FORMATS) -> tuple[DataFrame, DataFrame]:
    """(bars, quarantine) of request rows.

    bars: one row per (symbol, ts) of rows whose time parses and whose
    volume is not 0 (null and negative stay); identical repeats count once
    and the still-forming last bar stays.  quarantine: (symbol, fetched_at,
    date) of rows whose time does not parse.
    """
    parsed = with_ts(request_rows, "date", formats)
    quarantine = parsed.filter(F.col("ts").isNull()).select("symbol", "fetched_at", "date")
    good = drop_zero_volume(parsed.filter(F.col("ts").isNotNull()))
    bars = _newest(good, ["symbol", "ts"], OHLCV).select("symbol", "ts", *OHLCV, "fetched_at")
    return bars, quarantine
