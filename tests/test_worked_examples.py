"""Results worked out by hand on a few rows made up for each case."""

from __future__ import annotations

import datetime as dt

import pytest

from barwise.functions.prices import round_to_tick
from barwise.jobs.runs import refresh_store
from barwise.operators import orders as O
from barwise.operators import ticks as T
from barwise.operators.instruments import search_symbols
from barwise.session import run_dir
from barwise.sources import files
from barwise.sources.tables import read_table
from barwise.streaming.stateful import _round_tick
from tests.helpers import data_root

RECORDS = "symbol string, bar_size string, fetched_at timestamp_ntz, date string, open double, high double, low double, close double, volume bigint"
ONCE = {"availableNow": True}


def at(hour: int, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 5, hour, minute, second)


def reply(fetched: dt.datetime, date: str, close: float, volume: int = 10) -> tuple:
    return ("AAA", "5 mins", fetched, date, close, close, close, close, volume)


def watch(spark):
    return spark.createDataFrame([("AAA",)], "broker_symbol string")


def closes(df) -> list[float]:
    return sorted(r["close"] for r in df.collect())


def test_search_by_empty_short_and_full_patterns(spark):
    contracts = spark.createDataFrame(
        [(1, "ABB", "STK"), (2, "ABCAPITAL", "STK"), (3, "abb", "IND"), (4, "Z", "STK")], "con_id bigint, symbol string, sec_type string"
    )
    patterns = spark.createDataFrame([("",), ("a",), ("ABCAPITAL",), ("ABCAPITALS",), (None,)], "pattern string")
    found = {r["pattern"]: (r["match_count"], r["first_con_id"]) for r in search_symbols(patterns, contracts).collect()}
    assert found == {"": (4, 1), "a": (3, 1), "ABCAPITAL": (1, 2), "ABCAPITALS": (0, None)}


@pytest.mark.parametrize("tick, price, expected", [(0.05, 100.13, 100.15), (0.25, 100.25, 100.25), (0.25, 100.4, 100.5), (1.0, 2.5, 2.0)])
def test_tick_rounding_in_batch_and_stream(spark, tick, price, expected):
    rounded = spark.createDataFrame([(price,)], "p double").select(round_to_tick("p", tick)).first()[0]
    assert rounded == expected == _round_tick(price, tick)


def test_a_newest_request_without_usable_rows_empties_the_symbol(spark):
    store = run_dir(spark, "worked-store")
    old = [reply(at(10), "20240105  09:15:00", 1.0), reply(at(10), "20240105  09:20:00", 2.0)]
    refresh_store(spark.createDataFrame(old, RECORDS), watch(spark), store)
    assert closes(files.read_store(spark, store)) == [1.0, 2.0]
    new = spark.createDataFrame([*old, reply(at(11), "20240105  09:25:00", 3.0, 0), reply(at(11), "no time", 4.0)], RECORDS)
    refresh_store(new, watch(spark), store)
    refresh_store(new, watch(spark), store)
    assert closes(files.read_store(spark, store)) == []
    assert spark.read.parquet(f"{store}/_quarantine").count() == 1


def test_instrument_list_keeps_spaces_quotes_and_line_ends(spark):
    rows = [(" DURMARYOG\n", 'a "b", c ', "X", "INR", 1), ("M&M", None, " Y", "INR", None)]
    path = run_dir(spark, "worked-universe")
    files.write_universe_csv(spark.createDataFrame(rows, files.UNIVERSE_SCHEMA), path)
    assert sorted(map(tuple, files.read_universe_csv(spark, path).collect())) == rows


def test_bar_files_with_other_headers_and_names(spark, tmp_path):
    (tmp_path / "A+B.csv").write_bytes(b",DateTime,Open,High,Low,Close\r\n0,2024-01-05 09:15:00,1,4,0.5,2\r\n")
    (tmp_path / "C D.csv").write_text("Date,Open,High,Low,Close,Volume\n2024-01-05,1,4,0.5,2,")
    (tmp_path / "E_F_Minute.csv").write_text("Date,Open,High,Low,Close,Volume\n")
    found = sorted(map(tuple, files.read_bars_csv(spark, str(tmp_path)).collect()))
    assert found == [
        ("A+B", "5 mins", at(9, 15), True, "2024-01-05 09:15:00", 1.0, 4.0, 0.5, 2.0, None),
        ("C D", "1 day", at(0), True, "2024-01-05", 1.0, 4.0, 0.5, 2.0, None),
    ]


def test_no_order_id_repeats(spark):
    legs = O.order_legs(read_table(spark, data_root("odd"), "intents"))
    assert legs.count() == legs.select("account", "order_id").distinct().count() > 0


def test_bid_and_midpoint_bars(spark):
    quotes = spark.createDataFrame(
        [
            (1, "AAA", at(9, 15, 1), 1, 10.0, 1), (2, "AAA", at(9, 15, 2), 2, 12.0, 1), (3, "AAA", at(9, 15, 3), 1, -1.0, 1),
            (4, "AAA", at(9, 31), 1, 14.0, 1), (4, "AAA", at(9, 31), 1, 14.0, 1), (5, "AAA", at(9, 15, 4), 1, 8.0, 1),
        ],
        "seq bigint, symbol string, ts timestamp_ntz, field int, price double, size bigint",
    )
    bid = sorted(map(tuple, T.quote_bars(quotes, 900, "bid").collect()))
    assert bid == [("AAA", at(9, 15), 10.0, 10.0, 8.0, 8.0), ("AAA", at(9, 30), 14.0, 14.0, 14.0, 14.0)]
    mid = sorted(map(tuple, T.midpoint_bars(quotes, 60).collect()))
    assert mid == [("AAA", at(9, 15), 11.0, 11.0, 10.0, 10.0), ("AAA", at(9, 31), 13.0, 13.0, 13.0, 13.0)]
