"""Stores kept up to date in steps: what readers see, and in which order replies may come."""

from __future__ import annotations

import datetime as dt
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from barwise.jobs import indicators, runs, signals
from barwise.plans import inspect as P
from barwise.session import run_dir
from barwise.sources import bar_store as S
from barwise.sources import versions
from barwise.sources.tables import read_table, table_schema
from tests.helpers import assert_same_rows, data_root

DAYS = [dt.date(2024, 1, d) for d in (4, 5)]


def at(day: int, time: str) -> dt.datetime:
    return dt.datetime.combine(DAYS[day], dt.time.fromisoformat(time))


def row(start: dt.datetime, close: float | None, fetched: dt.datetime, volume: int | None = 7, symbol: str = "AAA") -> tuple:
    """One bar of a reply; its time is written as the fetch minute's parity decides, as collectors differ."""
    text = start.strftime("%Y%m%d  %H:%M:%S" if fetched.minute % 2 else "%d-%m-%Y %H:%M")
    return symbol, "5 mins", fetched, text, close, close, close, close, volume


REPLIES = [
    [row(at(0, "09:15"), 1.0, at(0, "15:40")), row(at(0, "09:20"), 2.0, at(0, "15:40")), row(at(0, "09:25"), 3.0, at(0, "15:40"), None)],
    # a day later one bar is withdrawn, one loses its price, one is still forming
    [row(at(0, "09:15"), 1.5, at(1, "09:17"), 0), row(at(0, "09:20"), None, at(1, "09:17")), row(at(1, "09:15"), 4.0, at(1, "09:17"))],
    [row(at(1, "09:15"), 5.0, at(1, "09:31"), -1), row(at(1, "09:20"), 6.0, at(1, "09:31"), symbol="aaa"), ("AAA", "5 mins", at(1, "09:31"), "junk", 1.0, 1.0, 1.0, 1.0, 1)],
]
EXPECTED = [("AAA", at(0, "09:25"), 3.0, None), ("AAA", at(1, "09:15"), 5.0, -1), ("aaa", at(1, "09:20"), 6.0, 7)]


def bars(df) -> list[tuple]:
    return sorted(map(tuple, df.select("symbol", "ts", "close", "volume").collect()))


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2] + [(0, 1, 0, 2, 1)])
def test_replies_may_come_in_any_order_and_again(spark, order):
    store = run_dir(spark, "test-merge")
    for i in order:
        S.merge_replies(spark.createDataFrame(REPLIES[i], table_schema("bar_records")), store)
    assert bars(S.stored_bars(spark, store)) == EXPECTED
    assert {r["date"] for r in spark.read.parquet(f"{store}/_quarantine").collect()} == {"junk"}


def test_only_touched_sessions_are_rewritten_and_read(spark):
    store = run_dir(spark, "test-sessions")
    assert bars(S.stored_bars(spark, store)) == []
    for reply in REPLIES:
        S.merge_replies(spark.createDataFrame(reply, table_schema("bar_records")), store)
    written = versions.manifest(spark, store).groupBy("session").count().collect()
    assert {r["session"]: r["count"] for r in written} == {DAYS[0]: 2, DAYS[1]: 2}
    assert versions.superseded(spark, store, "session").count() == 2
    recent = S.stored_history(spark, store, "2024-01-06 00:00:00", 1)
    assert bars(recent) == [r for r in EXPECTED if r[1] >= at(1, "00:00")]
    assert "session" in P.physical_plan(recent).split("PartitionFilters")[1].split("PushedFilters")[0]


def test_readers_keep_what_they_started_with(spark):
    store = run_dir(spark, "test-readers")
    S.merge_replies(spark.createDataFrame(REPLIES[0], table_schema("bar_records")), store)
    reader = S.stored_bars(spark, store)
    before = bars(reader)
    S.merge_replies(spark.createDataFrame(REPLIES[1], table_schema("bar_records")), store)
    assert bars(reader) == before != bars(S.stored_bars(spark, store))
    # data written without its manifest row, as after a crash, isn't read
    now = bars(S.stored_bars(spark, store))
    left = spark.createDataFrame([(1.0, DAYS[0])], "close double, session date")
    left.write.partitionBy("session").parquet(f"{store}/data/version=999999999999-left")
    assert bars(S.stored_bars(spark, store)) == now


def test_jobs_read_the_store_instead_of_raw_replies(spark):
    root, store = data_root("sf0.001"), run_dir(spark, "test-jobs")
    records = read_table(spark, root, "bar_records")
    cut = F.pmod(F.xxhash64("symbol", "fetched_at"), F.lit(2))
    for half in (0, 1):
        S.merge_replies(records.where(cut == half), store)
    jobs = (runs.orb_plain_signals_run, signals.orb_breakouts, indicators.sma)
    expected = [job(spark, root).toPandas() for job in jobs]
    spark.conf.set(S.BAR_STORE_CONF, store)
    try:
        for job, rows in zip(jobs, expected):
            assert_same_rows(job(spark, "/no/tables"), rows)
    finally:
        spark.conf.unset(S.BAR_STORE_CONF)
