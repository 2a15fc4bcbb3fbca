"""Bar jobs over the stored ``bar_records``, ``ticks``, ``quote_ticks`` and ``watchlist``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.operators import bars as B
from barwise.operators import ticks as T
from barwise.session import materialize
from barwise.sources.bar_store import clean_bars
from barwise.sources.tables import read_table


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bar_records")


def parse_bar_times(spark: SparkSession, root: str) -> DataFrame:
    """Every bar record with its parsed start time and whether parsing worked."""
    return B.parse_times(_records(spark, root)).select("symbol", "fetched_at", "date", "ts", "ts_ok")


def bars_from_records(spark: SparkSession, root: str) -> DataFrame:
    """One typed bar per (symbol, bar_size, ts), newest reply winning."""
    return B.bars_from_records(_records(spark, root))


def drop_zero_volume(spark: SparkSession, root: str) -> DataFrame:
    """Newest five-minute bars without the zero-volume ones."""
    return B.drop_zero_volume(B.newest_bars(_records(spark, root))).select("symbol", "ts", *B.OHLCV)


def closed_bars(spark: SparkSession, root: str) -> DataFrame:
    """Newest five-minute bars that had closed when their reply was fetched."""
    return B.closed_bars(B.newest_bars(_records(spark, root)))


def session_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean five-minute bars labelled with their trading day."""
    return clean_bars(spark, root).select("symbol", "ts", "session", *B.OHLCV)


def bar_history(spark: SparkSession, root: str, end: str = "2024-04-01 00:00:00") -> DataFrame:
    """Regular-hours clean bars of the 45 days before ``end``."""
    return B.bar_history(clean_bars(spark, root), end, 45).select("symbol", "ts", *B.OHLCV)


def resample_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars resampled to 15 and 30 minutes, aligned to midnight."""
    return B.resample_many(clean_bars(spark, root), (15, 30))


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars per symbol and session from clean five-minute bars."""
    return B.daily_bars(clean_bars(spark, root))


def latest_bars(spark: SparkSession, root: str) -> DataFrame:
    """The five newest clean bars of every symbol."""
    return B.latest_bars(clean_bars(spark, root), 5, 0).select("symbol", "ts", "rank", *B.OHLCV)


def watchlist_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean bars of the shortlisted symbols only."""
    return B.watchlist_bars(clean_bars(spark, root), read_table(spark, root, "watchlist")).select(
        "symbol", "ts", *B.OHLCV
    )


def bar_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of raw-bar problems per symbol and bar size, written as a Parquet table and read back."""
    return materialize(B.bar_quality_report(_records(spark, root)), "bar_quality_report")


def ticks_to_bars(spark: SparkSession, root: str) -> DataFrame:
    """Five-second trade bars with volume, weighted price and trade count."""
    return T.ticks_to_bars(read_table(spark, root, "ticks"), 5)


def midpoint_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute midpoint bars from the latest bid and ask."""
    return T.midpoint_bars(read_table(spark, root, "quote_ticks"), 60)


def bid_bars(spark: SparkSession, root: str) -> DataFrame:
    """Fifteen-minute bars of the bid price."""
    return T.quote_bars(read_table(spark, root, "quote_ticks"), 900, "bid")
