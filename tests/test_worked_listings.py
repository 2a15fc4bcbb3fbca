"""Listing rows, watchlists, unfinished bars and day phases on rows made up for each case, worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from barwise.functions.phases import session_phase
from barwise.operators.bars import closed_bars, watchlist_bars
from barwise.operators.instruments import attach_contract_ids, drop_incomplete, union_pages


def at(clock: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-03-05 {clock}")


def test_pages_are_joined_by_column_name_and_lose_incomplete_rows(spark):
    first = spark.createDataFrame([("A", "x"), ("B", None), ("C", "")], "symbol string, name string")
    second = spark.createDataFrame([("x", "A"), ("y", None)], "name string, symbol string")
    rows = drop_incomplete(union_pages(first, second), ["symbol", "name"])
    assert sorted(map(tuple, rows.collect())) == [("A", "x"), ("A", "x"), ("C", "")]


def test_smallest_stock_id_is_attached_once(spark):
    contracts = spark.createDataFrame(
        [("A", 9, "STK"), ("A", 4, "STK"), ("A", 1, "FUT"), ("a", 2, "STK")], "symbol string, con_id long, sec_type string"
    )
    rows = spark.createDataFrame([("A",), ("A",), ("B",), (None,)], "broker_symbol string")
    found = attach_contract_ids(rows, contracts).select("broker_symbol", "con_id", "match_count").collect()
    assert sorted(map(tuple, found), key=str) == [("A", 4, 2), ("A", 4, 2), ("B", None, 0), (None, None, 0)]


def test_unfinished_and_unwatched_bars_go(spark):
    bars = spark.createDataFrame(
        [("A", at("09:15"), at("09:20")), ("A", at("09:20"), at("09:24:59")), ("B", at("09:15"), at("10:00"))],
        "symbol string, ts timestamp_ntz, fetched_at timestamp_ntz",
    )
    assert sorted((r["symbol"], r["ts"]) for r in closed_bars(bars, "5 mins").collect()) == [("A", at("09:15")), ("B", at("09:15"))]
    watched = spark.createDataFrame([("A",), ("A",), ("b",), (None,)], "broker_symbol string")
    assert [r["symbol"] for r in watchlist_bars(bars, watched).collect()] == ["A", "A"]


def test_phases_begin_at_their_cutoffs(spark):
    times = spark.createDataFrame([(at(t),) for t in ("09:00", "15:29:59", "15:30")], "t timestamp_ntz")
    phases = [r[0] for r in times.orderBy("t").select(session_phase(F.col("t"))).collect()]
    assert phases == ["before_start", "square_off", "closed"]
