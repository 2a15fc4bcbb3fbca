"""Rankings, contract matches, code labels and flattening orders on rows made up for each case, worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from barwise.operators.bars import latest_bars
from barwise.operators.instruments import prepare_watchlist, rank_by_trade_count, resolve_contracts
from barwise.operators.orders import flatten_orders
from barwise.operators.records import classify_messages, label_quote_ticks
from tests.test_worked_listings import at


def test_last_bars_after_the_newest(spark):
    times = ["09:15", "09:20", "09:25", "09:30"]
    bars = spark.createDataFrame([("A", at(t)) for t in times] + [("B", at("09:15"))], "symbol string, ts timestamp_ntz")
    rows = lambda **how: sorted((r["symbol"], r["rank"], r["ts"]) for r in latest_bars(bars, **how).collect())
    assert rows(n=2, skip=1) == [("A", 0, at("09:25")), ("A", 1, at("09:20"))]
    assert rows(n=3) == [("A", 0, at("09:30")), ("A", 1, at("09:25")), ("A", 2, at("09:20")), ("B", 0, at("09:15"))]


def test_rank_counts_each_trade_and_symbol_once(spark):
    ticks = spark.createDataFrame([("C", 1), ("C", 1), ("B", 2), ("B", 3), ("D", 4), ("D", 5), ("D", 6)], "symbol string, seq long")
    screened = spark.createDataFrame([("C",), ("B",), ("B",), ("A",), ("E",)], "symbol string")
    rows = rank_by_trade_count(ticks, screened, k=3).orderBy("rank").collect()
    assert list(map(tuple, rows)) == [(1, "B", 2, 3), (2, "C", 1, 3), (3, "A", 0, 3)]


def test_watchlist_keeps_complete_rows_and_their_highest_id(spark):
    watched = spark.createDataFrame(
        [("b", 3, "INR"), ("A", 1, "INR"), ("A", 7, "INR"), ("A", 9, None), ("c", None, "INR"), (None, 2, "INR")],
        "broker_symbol string, con_id long, currency string",
    )
    assert list(map(tuple, prepare_watchlist(watched).collect())) == [("A", 7), ("b", 3)]


def test_requests_match_stocks_of_their_currency(spark):
    names = ("con_id", "symbol", "sec_type", "currency", "exchange")
    rows = [(1, "A", "STK", "INR", "NSE"), (2, "A", "STK", "INR", "BSE"), (3, "A", "STK", "USD", "NYSE"), (4, "A", "FUT", "INR", "NSE")]
    contracts = spark.createDataFrame(rows, ", ".join(f"{n} {'long' if n == 'con_id' else 'string'}" for n in names))
    contracts = contracts.withColumns({c: F.lit("x") for c in ("local_symbol", "long_name", "industry", "time_zone")})
    requests = spark.createDataFrame([("A", "INR", 8), ("B", "INR", 9), (None, "INR", 7)], "broker_symbol string, currency string, con_id long")
    found = resolve_contracts(requests, contracts).select("broker_symbol", "request_con_id", "match_count", "con_id").collect()
    assert sorted(map(tuple, found), key=str) == [("A", 8, 2, 1), ("A", 8, 2, 2), ("B", 9, 0, None)]


def test_messages_and_quote_fields_by_code(spark):
    codes = {2104: "info", 2137: "notice", 202: "cancelled", 399: "warning", 201: "fatal", 502: "fatal", 1100: "error"}
    messages = spark.createDataFrame([(n, at("10:00"), 1, c) for n, c in enumerate([*codes])], "seq long, ts timestamp_ntz, req_id long, code int")
    found = classify_messages(messages.union(messages)).select("code", "severity", "fatal").collect()
    assert sorted(map(tuple, found)) == sorted((c, s, c in (201, 502)) for c, s in codes.items())
    fields = spark.createDataFrame([(f,) for f in (1, 9, 0, 66, 75, 66)], "field int")
    found = sorted(map(tuple, label_quote_ticks(fields).collect()))
    assert found == [(0, None, False), (1, "bid", False), (9, "close", False), (66, "delayed", True), (66, "delayed", True), (75, "delayed", True)]


def test_open_positions_are_closed_in_whole_units(spark):
    latest = spark.createDataFrame([("X", "A", 10.7), ("X", "B", -3.0), ("Y", "A", 0.0), ("Y", "B", 2.0)], "account string, symbol string, position double")
    legs = lambda orders: sorted((r["account"], r["symbol"], r["action"], r["order_type"], r["quantity"]) for r in orders.collect())
    assert legs(flatten_orders(latest)) == [("X", "A", "SELL", "MKT", 10.0), ("X", "B", "BUY", "MKT", 3.0), ("Y", "B", "SELL", "MKT", 2.0)]
    exits = spark.createDataFrame([("B", "Y"), ("B", "Y"), ("A", "Y")], "symbol string, account string")
    assert legs(flatten_orders(latest, exits)) == [("Y", "B", "SELL", "MKT", 2.0)]
