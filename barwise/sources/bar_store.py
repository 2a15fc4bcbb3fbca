"""Clean five-minute bars kept by session and brought up to date reply by reply.

The store holds the newest version of every bar, also of those that no longer
count (zero volume, a missing price, still forming), so replies can be merged in
any order: an older reply that arrives late never brings a withdrawn bar back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.times import DATETIME_FORMATS
from barwise.operators import bars as B
from barwise.sources import versions
from barwise.sources.tables import read_table

#: Setting with the path of a session store that jobs read instead of raw replies.
BAR_STORE_CONF = "barwise.bar.store"
SCHEMA = (
    "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume bigint, "
    "fetched_at timestamp_ntz, session date"
)


def merge_replies(records: DataFrame, store: str, bar_size: str = B.INTRADAY) -> None:
    """Merge history replies into the store; only the sessions they hold bars of are rewritten.

    Of several versions of a bar the one fetched last counts.  The order of
    replies, and how many come at once, doesn't matter; a reply merged again
    changes nothing.  Rows whose time doesn't parse are added to
    ``<store>/_quarantine``.
    """
    spark = records.sparkSession
    rows = B.with_ts(records.where(F.col("bar_size") == bar_size), "date", DATETIME_FORMATS)
    unreadable = rows.where("ts is null").select("symbol", "fetched_at", "date", *B.OHLCV)
    unreadable.write.mode("append").parquet(f"{store}/_quarantine")
    fresh = rows.where("ts is not null").withColumn("session", F.to_date("ts"))
    touched = [r["session"] for r in fresh.select("session").distinct().collect()]
    if not touched:
        return
    stored = versions.current(spark, store, "session", SCHEMA, touched)
    columns = ["symbol", "ts", *B.OHLCV, "fetched_at", "session"]
    newest = B._newest(stored.select(columns).unionByName(fresh.select(columns)), ["symbol", "ts", "session"], B.OHLCV)
    versions.publish(newest, store, "session", ("symbol", "ts"), spark.createDataFrame([(s,) for s in touched], "session date"))


def stored_bars(spark: SparkSession, store: str) -> DataFrame:
    """The store's clean bars: closed when fetched, with all prices and a volume other than zero."""
    bars = B.closed_bars(versions.current(spark, store, "session", SCHEMA))
    return B.drop_missing_prices(B.drop_zero_volume(bars)).select("symbol", "ts", "session", *B.OHLCV, "fetched_at")


def stored_history(spark: SparkSession, store: str, end: str, lookback_days: int = 45, **hours) -> DataFrame:
    """:func:`barwise.operators.bars.bar_history` of the store, reading the look-back's sessions only."""
    last = F.to_date(F.lit(end).cast("timestamp_ntz"))
    sessions = stored_bars(spark, store).where(F.col("session").between(F.date_sub(last, lookback_days), last))
    return B.bar_history(sessions, end, lookback_days, **hours)


def clean_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean five-minute bars, from the store that ``barwise.bar.store`` names or else from the raw replies under ``root``."""
    store = spark.conf.get(BAR_STORE_CONF, None)
    if store:
        return stored_bars(spark, store).drop("fetched_at")
    return B.clean_bars(read_table(spark, root, "bar_records"))
