"""End-to-end runs: jobs that write their outputs and return what they wrote.

Each run writes into a fresh folder under the session's shared folder
(``spark.checkpoint.dir``).  Results are written once and read back, so the
returned DataFrame is exactly what was stored and the plan is not computed
twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.jobs.signals import shared_clean, trend_signal_table
from barwise.operators import bars as B
from barwise.operators import context as C
from barwise.operators import instruments as U
from barwise.operators import orders as O
from barwise.operators import records as R
from barwise.operators import signals as S
from barwise.session import materialize, run_dir
from barwise.sources import files, versions
from barwise.sources.bar_store import merge_replies, stored_bars
from barwise.sources.tables import read_table

log = logging.getLogger(__name__)


def _stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting the lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_bars_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export newest non-zero-volume five-minute bars as one CSV data set per grain and symbol."""
    bars = B.drop_zero_volume(B.newest_bars(read_table(spark, root, "bar_records")))
    out = run_dir(spark, "write_bars_csv")
    files.write_bars_csv(files.bar_csv_frame(bars, B.INTRADAY), out)
    return files.read_bar_csv_store(spark, out).select(
        "grain", "symbol", "ts", "date", "open", "high", "low", "close", "volume"
    )


def publish_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Publish each symbol's newest five-minute reply, replacing only that symbol's history."""
    request = B.newest_request(read_table(spark, root, "bar_records"))
    bars, _ = B.snapshot_bars(request)
    store = run_dir(spark, "publish_snapshot")
    files.publish_store(bars, store)
    return files.read_store(spark, store)


def refresh_store(records: DataFrame, watchlist: DataFrame, store: str, bar_size: str = B.INTRADAY) -> None:
    """Refresh the bar store of every watchlist symbol from its newest history request.

    Only symbols whose newest request is newer than the one recorded in the
    store's manifest are rewritten, all in one step (read the store with
    :func:`barwise.sources.files.read_store`).  Rows whose time does not parse
    go to ``<store>/_quarantine``.  A run stopped part-way has changed nothing
    for readers and is simply run again.
    """
    spark = records.sparkSession
    watched = B.watchlist_bars(records.filter(F.col("bar_size") == bar_size), watchlist)
    request = B.newest_request(watched, bar_size)
    newest = request.select("symbol", "fetched_at").distinct()
    done = versions.manifest(spark, store)
    if done is not None:
        newest = newest.join(done, (newest["symbol"] == done["symbol"]) & (newest["fetched_at"] <= done["fetched_at"]), "left_anti")
    todo = materialize(newest, "refresh_store")
    rows = request.join(todo, ["symbol", "fetched_at"], "left_semi")
    bars, quarantine = B.snapshot_bars(rows)
    # one folder for each request, so a rerun replaces its own rows
    quarantine.withColumn("request", F.date_format("fetched_at", "yyyyMMdd-HHmmss.SSSSSS")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("symbol", "request").parquet(f"{store}/_quarantine")
    if not todo.isEmpty():
        files.publish_store(bars, store, todo)


def session_bar_store_run(spark: SparkSession, root: str) -> DataFrame:
    """Merge every history reply into a new store of clean five-minute bars by session; return the store."""
    store = run_dir(spark, "session_bar_store_run")
    merge_replies(read_table(spark, root, "bar_records"), store)
    return stored_bars(spark, store).select("symbol", "ts", "session", *B.OHLCV, "fetched_at")


def bar_collection_run(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the published five-minute store of every watchlist symbol; return the store."""
    store = run_dir(spark, "bar_collection_run")
    refresh_store(read_table(spark, root, "bar_records"), read_table(spark, root, "watchlist"), store)
    return files.read_store(spark, store)


def read_bars_csv(spark: SparkSession, root: str) -> DataFrame:
    """Bars of the stored bar files, symbol and grain taken from each file's name."""
    return files.bars_from_files(read_table(spark, root, "bar_files"))


def universe(pages: DataFrame, contracts: DataFrame) -> DataFrame:
    """Stock universe from stored listing pages: excluded symbols dropped, contract ids attached, header checked."""
    rows = U.exclude_symbols(U.union_pages(U.listing_rows(pages)))
    with_ids = U.attach_contract_ids(rows, contracts)
    return with_ids.join(U.header_check(pages), "page_id", "left").select(
        "page_id", "row_no", "broker_symbol", "description", "symbol", "currency", "con_id", "match_count",
        F.coalesce(F.col("header_ok"), F.lit(False)).alias("header_ok"),
    )


def stock_universe_build(spark: SparkSession, root: str) -> DataFrame:
    """Listing pages to the stock universe with contract ids; writes the universe CSV and a page warning table."""
    pages = read_table(spark, root, "listing_pages")
    out = run_dir(spark, "stock_universe_build")
    built = _stage(universe(pages, read_table(spark, root, "contracts")), f"{out}/universe.parquet")
    bad = built.filter(~F.col("header_ok")).select("page_id").distinct()
    bad.write.mode("overwrite").parquet(f"{out}/header_warnings")
    bad_count = spark.read.parquet(f"{out}/header_warnings").count()
    if bad_count:
        log.warning("%d listing pages have an unexpected header; their ids are in %s/header_warnings", bad_count, out)
    files.write_universe_csv(
        built.select("broker_symbol", "description", "symbol", "currency", "con_id"), f"{out}/universe.csv"
    )
    return built


def read_universe_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the stock universe as CSV with a header and no index, and read it back."""
    pages = read_table(spark, root, "listing_pages")
    rows = universe(pages, read_table(spark, root, "contracts"))
    path = f"{run_dir(spark, 'read_universe_csv')}/universe.csv"
    files.write_universe_csv(rows.select("broker_symbol", "description", "symbol", "currency", "con_id"), path)
    return files.read_universe_csv(spark, path)


def _signal_run(spark: SparkSession, signals: DataFrame, job: str) -> DataFrame:
    out = run_dir(spark, job)
    staged = _stage(signals, f"{out}/signals")
    O.orders_with_stop(S.entry_orders(staged)).write.mode("overwrite").parquet(f"{out}/entry_orders")
    S.exit_orders(staged).write.mode("overwrite").parquet(f"{out}/exit_orders")
    return staged


PLAIN_COLUMNS = (
    "symbol", "session", "side", "entry_ts", "entry_close", "or_high", "or_low", "prior_atr", "stop",
    "quantity", "exit_ts", "exit_reason", "exit_close",
)


def orb_plain_signals_run(spark: SparkSession, root: str) -> DataFrame:
    """Plain breakout entries with ATR stops and exits; writes entry and exit order tables."""
    bars = shared_clean(spark, root)
    signals = S.with_stops(S.orb_signals(bars), C.prior_day_context(bars)).select(*PLAIN_COLUMNS)
    return _signal_run(spark, signals, "orb_plain_signals_run")


def orb_signals_from_files(spark: SparkSession, root: str) -> DataFrame:
    """Plain breakout signals from the collectors' bar files, with the stop's ATR from each symbol's own daily file.

    Writes the entry and exit order tables, and the lines that couldn't be read.
    """
    bars, unreadable = files.collected_bars(read_table(spark, root, "bar_files"))
    unreadable.write.parquet(f"{run_dir(spark, 'orb_signals_from_files')}/unreadable_lines")
    bars = materialize(bars, "collected_bars")
    minute, daily = (bars.where(F.col("grain") == g).drop("grain") for g in (files.MINUTE_GRAIN, files.DAILY_GRAIN))
    signals = S.with_stops(S.orb_signals(minute), C.prior_day_context(minute, daily)).select(*PLAIN_COLUMNS)
    return _signal_run(spark, signals, "orb_signals_from_files")


def orb_trend_signals_run(spark: SparkSession, root: str) -> DataFrame:
    """Trend-filtered, ATR-gated breakout entries with stops and exits; writes entry and exit order tables."""
    bars = shared_clean(spark, root)
    signals = trend_signal_table(bars).select(*PLAIN_COLUMNS)
    return _signal_run(spark, signals, "orb_trend_signals_run")


def continuous_futures_build(spark: SparkSession, root: str) -> DataFrame:
    """One unadjusted daily series per futures root, written as one data set per root."""
    daily = U.daily_futures_bars(read_table(spark, root, "bar_records"))
    series = U.continuous_futures(daily, read_table(spark, root, "contracts"))
    out = f"{run_dir(spark, 'continuous_futures_build')}/series"
    series.repartition("root").sortWithinPartitions("root", "session").write.mode("overwrite").partitionBy(
        "root"
    ).parquet(out)
    stored = spark.read.schema(series.schema).option("basePath", out).parquet(out)
    return stored.select(*series.columns)


def order_reconciliation_run(spark: SparkSession, root: str, within_seconds: int = 5) -> DataFrame:
    """Per request: acknowledgement within the wait, latest status and executed shares.

    Writes the order legs of every request and the requests with no answer
    within the wait.
    """
    intents = read_table(spark, root, "intents")
    status = read_table(spark, root, "order_status")
    execs = read_table(spark, root, "executions")
    out = run_dir(spark, "order_reconciliation_run")
    O.order_legs(intents).write.mode("overwrite").parquet(f"{out}/order_legs")
    flags = R.order_acknowledgements(intents, status, execs, within_seconds)
    last = R.latest_order_status(status).select(
        "account", F.col("order_id").alias("parent_id"), F.col("status").alias("latest_status"), "filled", "remaining"
    )
    shares = R.executed_shares(execs).withColumnRenamed("order_id", "parent_id")
    result = (
        flags.join(last, ["account", "parent_id"], "left")
        .join(shares, ["account", "parent_id"], "left")
        .withColumn("exec_shares", F.coalesce(F.col("exec_shares"), F.lit(0.0)))
        .select(
            "account", "parent_id", "symbol", "submitted", "executed", "placed", "latest_status", "filled",
            "remaining", "exec_shares",
        )
    )
    staged = _stage(result, f"{out}/reconciliation")
    staged.filter(~F.col("placed")).write.mode("overwrite").parquet(f"{out}/unanswered")
    return staged
