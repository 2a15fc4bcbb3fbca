"""Calendars, file signals and reports on small tables made up for each case, worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from barwise.jobs import reports, runs
from barwise.operators import bars as B
from barwise.operators.calendar import trading_days
from barwise.operators.context import prior_day_context
from barwise.operators.reports import walk_forward
from barwise.sources.tables import read_table
from tests.test_worked_jobs import DAY, at, store


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_context_from_a_daily_feed_with_other_days(spark):
    day = lambda n: DAY + dt.timedelta(days=n)
    daily = spark.createDataFrame(
        [("AAA", day(n), 10.0, 11.0, 9.0, 100.0 + n) for n in (-9, -7, -6, 0, 1, 5)], "symbol string, session date, open double, high double, low double, close double"
    )
    bars = spark.createDataFrame([(s, day(n)) for s, n in (("AAA", -9), ("AAA", -6), ("AAA", 0), ("AAA", 0), ("AAA", 3), ("BBB", 0))], "symbol string, session date")
    found = {(r["symbol"], r["session"]): (r["prior_session"], r["prior_close"]) for r in prior_day_context(bars, daily, period=3).collect()}
    assert found == {
        ("AAA", day(-9)): (None, None), ("AAA", day(-6)): (day(-7), 93.0), ("AAA", day(0)): (day(-6), 94.0),
        ("AAA", day(3)): (day(1), 101.0), ("BBB", day(0)): (None, None),
    }


def test_signals_from_bar_files(spark, tmp_path):
    """The ATR comes from the daily file, whose range is always 2, though the minute bars hardly move before."""
    days = [DAY - dt.timedelta(days=n) for n in range(20, 5, -1)]
    header = "Date,Open,High,Low,Close,Volume"
    daily = "\r\n".join([header, *(f"{d},101,102,100,101,5" for d in days), f"{DAY},1,900,1,1,5"])
    minute = "\n".join([
        header, f"{DAY} 09:25:00,1,103,100,99,5", f"{DAY} 09:25:00,1,103,100,103,", f"{DAY} 09:15:00,1,102,100,101,-1",
        f"{DAY} 09:20:00,1,200,100,200,0", f"{DAY} 09:20:00,1,200,100,2x,5", f"{DAY},1,1,1,1,1", f"{DAY} 15:10:00,1,103,100,102,7",
    ])
    files = {"M&M_Daily.csv": daily, "M&M_Minute.csv": minute, "m&m_Minute.csv": minute, "M&M.csv": minute.replace("103", "1")}
    store(spark, str(tmp_path), "bar_files", [{"file_name": n, "content": c} for n, c in files.items()])
    found = rows(runs.orb_signals_from_files(spark, str(tmp_path)))
    high, low = 102 * 1.001, 100 * 0.999
    assert found == [("M&M", DAY, "BUY", at("09:25"), 103.0, pytest.approx(high), pytest.approx(low), pytest.approx(2), 97.9, 75, at("15:10"), "time", 102.0)]


CONTRACTS = [
    {"con_id": 1, "symbol": "AAA", "sec_type": "STK", "time_zone": "Asia/Kolkata",
     "trading_hours": "20240115:0915-20240115:1200;20240115:1300-20240115:1530;20240115:0915-20240115:1200;20240116:CLOSED;soon;20241399:CLOSED"},
    # a session past midnight, across a change to daylight saving time
    {"con_id": 2, "symbol": "AAA", "sec_type": "STK", "time_zone": "US/Eastern", "trading_hours": "20240309:2200-20240310:0400;20240115:1000-20240115:1100"},
    {"con_id": 3, "symbol": "BBB", "sec_type": "STK", "time_zone": "Asia/Kolkata", "trading_hours": "20240115:1000-20240115:1010"},
    {"con_id": 4, "symbol": "AAA", "sec_type": "FUT", "time_zone": "Asia/Kolkata", "trading_hours": "20240115:0000-20240116:0000"},
]


def test_trading_hours_audit(spark, tmp_path):
    store(spark, str(tmp_path), "contracts", CONTRACTS)
    times = ["2024-01-15 09:14:59", "2024-01-15 09:15:00", "2024-01-15 10:30:00", "2024-01-15 12:00:00", "2024-01-16 10:00:00",
             "2024-03-09 23:00:00", "2024-03-10 03:59:59", "2024-03-10 04:00:00", "2024-01-15 09:15:00"]
    ticks = [{"seq": i % 8, "symbol": "AAA", "ts": dt.datetime.fromisoformat(t)} for i, t in enumerate(times)]
    ticks[8]["seq"] = 1  # a copy
    store(spark, str(tmp_path), "ticks", ticks)
    utc = lambda text: dt.datetime.fromisoformat(text)
    assert rows(reports.trading_hours_audit(spark, str(tmp_path))) == sorted([
        (1, dt.date(2024, 1, 15), "AAA", utc("2024-01-15 03:45"), utc("2024-01-15 10:00"), 2, 2),
        (1, dt.date(2024, 1, 16), "AAA", None, None, 0, 1),
        (2, dt.date(2024, 1, 15), "AAA", utc("2024-01-15 15:00"), utc("2024-01-15 16:00"), 1, 3),
        (2, dt.date(2024, 3, 9), "AAA", utc("2024-03-10 03:00"), utc("2024-03-10 08:00"), 2, 0),
        (3, dt.date(2024, 1, 15), "BBB", utc("2024-01-15 04:30"), utc("2024-01-15 04:40"), 0, 0),
    ], key=str)


def test_bars_in_each_instruments_own_hours(spark, tmp_path):
    store(spark, str(tmp_path), "contracts", [CONTRACTS[0], CONTRACTS[2]])
    bars = [(s, dt.datetime.combine(d, dt.time(h, m))) for s in ("AAA", "BBB") for d in (DAY, DAY + dt.timedelta(1)) for h, m in ((9, 10), (9, 15), (10, 5), (12, 30), (15, 25))]
    history = B.bar_history(spark.createDataFrame(bars, "symbol string, ts timestamp_ntz"), "2024-02-01 00:00:00", calendar=trading_days(read_table(spark, str(tmp_path), "contracts")))
    assert set(rows(history)) == {("AAA", at("09:15")), ("AAA", at("10:05")), ("AAA", at("15:25")), ("BBB", at("10:05"))}


def test_walk_forward_looks_back_only(spark):
    day = lambda n: DAY + dt.timedelta(days=n)
    trades = [(5, 0, 1.004), (10, 0, 1.001), (30, 1, 5.0), (10, 1, -3.0), (5, 2, None), (10, 3, 2.0), (30, 3, 9.0), (5, 4, 7.0)]
    table = spark.createDataFrame([(m, "AAA", day(n), p) for m, n, p in trades] + [(5, "BBB", day(0), 4.0)], "minutes int, symbol string, session date, profit double")
    expected = [("AAA", day(1), 5, 1.0, 0.0, 5.0), ("AAA", day(3), 30, 5.0, 9.0, 9.0), ("AAA", day(4), 30, 14.0, 0.0, 7.0)]
    assert rows(walk_forward(table)) == expected
    assert rows(walk_forward(table.where(F.col("session") < day(4)))) == expected[:2]


def test_longer_opening_ranges_delay_the_entry(spark):
    from barwise.operators.signals import orb_signals

    quotes = [("09:15", 100, 99, 100), ("09:20", 103, 99, 102), ("09:25", 104, 99, 104), ("09:30", 105, 99, 105), ("09:45", 110, 99, 110), ("15:10", 110, 99, 100)]
    bars = spark.createDataFrame([("AAA", DAY, at(t), float(h), float(lo), float(c)) for t, h, lo, c in quotes], "symbol string, session date, ts timestamp_ntz, high double, low double, close double")
    entries = {n: [(r["entry_ts"], round(r["or_high"], 3)) for r in orb_signals(bars, range_minutes=n).collect()] for n in (5, 10, 30)}
    assert entries == {5: [(at("09:20"), 100.1)], 10: [(at("09:25"), 103.103)], 30: [(at("09:45"), 105.105)]}


def test_execution_costs(spark, tmp_path):
    root = str(tmp_path)
    request = lambda i, action, time, symbol="AAA": {"parent_id": i, "account": "X", "symbol": symbol, "action": action, "ts": at(time), "quantity": 10.0}
    store(spark, root, "intents", [request(1, "BUY", "10:00:00"), request(4, "SELL", "10:00:02"), request(7, "BUY", "09:00:00"), request(10, "BUY", "11:00:00"), request(13, "SELL", "11:00:00", "aaa")])
    done = lambda i, order, filled, price, account="X": {"seq": i, "account": account, "order_id": order, "ts": at("12:00"), "filled": filled, "avg_fill_price": price}
    store(spark, root, "order_status", [
        done(1, 1, 5.0, 1.0), done(2, 1, 10.0, 101.0), done(3, 4, 10.0, 101.0), done(4, 5, 10.0, 1.0), done(5, 7, 2.0, 100.0),
        done(6, 10, 3.0, 1.0), done(7, 10, 0.0, 0.0), done(8, 13, 1.0, 50.0), done(9, 4, 99.0, 9.0, "Y"),
    ])
    quote = lambda i, time, field, price, day=DAY: {"seq": i, "symbol": "AAA", "ts": at(time, day), "field": field, "price": price}
    store(spark, root, "quote_ticks", [
        quote(1, "15:00", 1, 5.0, DAY - dt.timedelta(1)), quote(2, "15:00", 2, 5.0, DAY - dt.timedelta(1)), quote(3, "09:59:58", 1, 99.0), quote(4, "10:00:00", 2, 103.0),
        quote(5, "10:00:00", 2, 101.0), quote(6, "10:00:00", 1, -1.0), quote(6, "10:00:00", 1, -1.0), quote(7, "10:00:01", 1, None), quote(8, "10:00:02", 1, 105.0), quote(9, "10:00:03", 2, 1.0),
    ])
    assert rows(reports.execution_cost_report(spark, root)) == sorted([
        (1, "X", "AAA", "BUY", 10.0, 101.0, 99.0, 101.0, 100.0, 10.0, 100.0),
        (4, "X", "AAA", "SELL", 10.0, 101.0, 105.0, 101.0, 103.0, 20.0, 194.1748),
        (7, "X", "AAA", "BUY", 2.0, 100.0, None, None, None, None, None),
        (13, "X", "aaa", "SELL", 1.0, 50.0, None, None, None, None, None),
    ], key=str)


def test_profit_ledger(spark, tmp_path):
    root = str(tmp_path)
    store(spark, root, "intents", [{"parent_id": i, "account": "X", "symbol": "AAA", "action": a} for i, a in ((3, "BUY"), (6, "BUY"), (9, "SELL"))])
    done = lambda order, time, filled, price: {"seq": order, "account": "X", "order_id": order, "ts": at(time), "filled": filled, "avg_fill_price": price}
    # buys 10 at 100 and 30 at 104, sells 20 at 110 as a child, then 50 at 90, which leaves 30 short
    store(spark, root, "order_status", [
        done(3, "10:00", 10.0, 100.0), done(6, "10:01", 30.0, 104.0), done(7, "10:02", 20.0, 110.0), done(9, "10:03", 50.0, 90.0), done(99, "10:04", 5.0, 1.0), done(4, "10:05", 0.0, 0.0),
    ])
    assert rows(reports.realised_profit_ledger(spark, root)) == [("X", "AAA", 4, 20 * 7.0 - 20 * 13.0, -30.0, 90.0)]


def test_profits_and_open_positions_add_up(spark, tmp_path):
    """Money paid and received equals realised profit less what open positions cost."""
    rng, root = random.Random(2), str(tmp_path)
    requests = [{"parent_id": 3 * i, "account": rng.choice("XY"), "symbol": rng.choice("AB"), "action": rng.choice(["BUY", "SELL"])} for i in range(300)]
    store(spark, root, "intents", requests)
    fills = [(r, r["parent_id"] + leg, float(rng.randint(0, 9)), rng.randint(50, 150) / 2) for r in requests for leg in (0, 2)]
    store(spark, root, "order_status", [
        {"seq": i, "account": r["account"], "order_id": order, "ts": at("10:00") + dt.timedelta(seconds=rng.randint(0, 500)), "filled": q, "avg_fill_price": p}
        for i, (r, order, q, p) in enumerate(fills)
    ])
    for row in reports.realised_profit_ledger(spark, root).collect():
        own = [(r, order, q, p) for r, order, q, p in fills if (r["account"], r["symbol"]) == (row["account"], row["symbol"]) and q]
        signed = [(q if (r["action"] == "BUY") == (order == r["parent_id"]) else -q, p) for r, order, q, p in own]
        assert row["trades"] == len(own) and row["open_quantity"] == sum(q for q, _ in signed)
        assert row["realised_profit"] - row["open_quantity"] * (row["avg_cost"] or 0) == pytest.approx(-sum(q * p for q, p in signed))
