"""Bars from tick streams: trade bars and midpoint bars.

Tick tables grow without bound per symbol, so nothing here partitions by
symbol alone.  Work is keyed by (symbol, bucket): ticks are hash-partitioned
once on that pair, and de-duplication, ordering and aggregation all reuse the
same partitioning.  State that crosses buckets (the latest bid and ask) is
carried with a scan over the per-bucket summary, which is bounded by time,
not by tick count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.times import bucket_start


def _by_bucket(ticks: DataFrame, seconds: int) -> DataFrame:
    """Ticks tagged with their bucket, one row per ``seq``, partitioned by (symbol, bucket)."""
    tagged = ticks.withColumn("_bucket", bucket_start("ts", seconds))
    # Copies of a tick share symbol, time and therefore bucket, so removing
    # them inside the (symbol, bucket) partitioning needs no extra shuffle.
    return tagged.repartition("symbol", "_bucket").dropDuplicates(["symbol", "_bucket", "seq"])


def ticks_to_bars(ticks: DataFrame, seconds: int = 5) -> DataFrame:
    """Trade bars of ``seconds`` length from trade ticks.

    Copies of a tick (same ``seq``) count once; ticks without a price are
    ignored.  open/close are the first/last price by (ts, seq), volume the
    summed size, ``trade_count`` the number of ticks and ``wap`` the
    size-weighted price (null when the size sum is 0).
    """
    order = F.struct("ts", "seq")
    return (
        _by_bucket(ticks.filter(F.col("price").isNotNull()), seconds)
        .groupBy("symbol", "_bucket")
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.sum("size").alias("volume"),
            F.try_divide(F.sum(F.col("price") * F.col("size")), F.sum("size")).alias("wap"),
            F.count(F.lit(1)).alias("trade_count"),
        )
        .select(
            "symbol", F.col("_bucket").alias("ts"), "open", "high", "low", "close", "volume", "wap", "trade_count"
        )
    )


def _bar(value: str) -> list[Column]:
    """First, highest, lowest and last non-null ``value`` of a group by (ts, seq)."""
    at = F.when(F.col(value).isNotNull(), F.struct("ts", "seq"))
    return [
        F.min_by(value, at).alias(f"{value}_open"),
        F.max(value).alias(f"{value}_high"),
        F.min(value).alias(f"{value}_low"),
        F.max_by(value, at).alias(f"{value}_close"),
    ]


def midpoint_buckets(quote_ticks: DataFrame, seconds: int, bid_field: int = 1, ask_field: int = 2) -> DataFrame:
    """Summary of each (symbol, bucket) of quote ticks, which :func:`complete_midpoints` turns into a bar.

    ``mid_*`` describe the mids once the bucket has seen both sides.  Ticks
    before that have one side only; ``lone_*`` describe their prices.  ``bid``
    and ``ask`` are the last ones of the bucket.
    """
    quotes = quote_ticks.filter(F.col("field").isin(bid_field, ask_field) & (F.col("price") > 0))
    upto = Window.partitionBy("symbol", "_bucket").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
    side = lambda field: F.last(F.when(F.col("field") == field, F.col("price")), ignorenulls=True).over(upto)
    quotes = _by_bucket(quotes, seconds).select(
        "symbol", "_bucket", "ts", "seq", side(bid_field).alias("bid"), side(ask_field).alias("ask")
    )
    quotes = quotes.withColumn("mid", (F.col("bid") + F.col("ask")) / 2)
    quotes = quotes.withColumn("lone", F.when(F.col("mid").isNull(), F.coalesce("bid", "ask")))
    order = F.struct("ts", "seq")
    return quotes.groupBy("symbol", "_bucket").agg(
        *_bar("mid"),
        *_bar("lone"),
        F.bool_or(F.col("lone").isNotNull() & F.col("bid").isNotNull()).alias("lone_is_bid"),
        F.max_by("bid", order).alias("bid"),
        F.max_by("ask", order).alias("ask"),
    ).withColumnRenamed("_bucket", "ts")


def complete_midpoints(buckets: DataFrame) -> DataFrame:
    """Midpoint bars from bucket summaries, with the latest bid and ask carried over from earlier buckets.

    The mids of lone prices take the other side from before the bucket.
    Rounding keeps order, so the mid of the highest lone price is the highest
    of their mids.
    """
    before = Window.partitionBy("symbol").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.withColumns({f"before_{c}": F.last(c, ignorenulls=True).over(before) for c in ("bid", "ask")})
    other = F.when(F.col("lone_is_bid"), F.col("before_ask")).otherwise(F.col("before_bid"))
    lone = {part: (F.col(f"lone_{part}") + other) / 2 for part in ("open", "high", "low", "close")}
    return carried.select(
        "symbol",
        "ts",
        F.coalesce(lone["open"], "mid_open").alias("open"),
        F.greatest(lone["high"], "mid_high").alias("high"),
        F.least(lone["low"], "mid_low").alias("low"),
        F.coalesce("mid_close", lone["close"]).alias("close"),
    ).filter(F.col("open").isNotNull())


def midpoint_bars(quote_ticks: DataFrame, seconds: int = 60, bid_field: int = 1, ask_field: int = 2) -> DataFrame:
    """Midpoint bars from bid and ask quote ticks.

    At every bid or ask tick with a positive price, bid and ask are the latest
    such prices up to and including it (across buckets and sessions), and the
    mid is their mean once both exist.  Bars hold the first, highest, lowest
    and last mid by (ts, seq) of each bucket; there is no volume.

    Ticks are read and shuffled once; only the bucket summaries are scanned
    per symbol.
    """
    return complete_midpoints(midpoint_buckets(quote_ticks, seconds, bid_field, ask_field))


QUOTE_BASIS = {"bid": 1, "ask": 2}


def quote_bars(quote_ticks: DataFrame, seconds: int = 60, basis: str = "bid") -> DataFrame:
    """Bars of one quoted price (``bid`` or ``ask``) from quote ticks; no volume.

    Copies of a tick count once; ticks without a positive price are ignored
    (-1 means no data).  open/close are the first/last price by (ts, seq).
    """
    field = QUOTE_BASIS[basis]
    quotes = quote_ticks.filter((F.col("field") == field) & (F.col("price") > 0))
    order = F.struct("ts", "seq")
    return (
        _by_bucket(quotes, seconds)
        .groupBy("symbol", "_bucket")
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
        )
        .select("symbol", F.col("_bucket").alias("ts"), "open", "high", "low", "close")
    )


def bars_by_basis(ticks: DataFrame | None, quote_ticks: DataFrame | None, seconds: int, basis: str = "trades") -> DataFrame:
    """Bars of ``seconds`` length on a basis: ``trades`` (trade ticks), ``bid``, ``ask`` or ``midpoint`` (quote ticks)."""
    if basis == "trades":
        return ticks_to_bars(ticks, seconds)
    if basis == "midpoint":
        return midpoint_bars(quote_ticks, seconds)
    return quote_bars(quote_ticks, seconds, basis)
