"""Backtest of breakout trades on bars made up for the test, worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from barwise.operators.reports import backtest_summary, backtest_trades

DAYS = [dt.date(2024, 1, d) for d in (2, 3, 4)]


def at(day: dt.date, minute: int) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(10, minute))


def test_stops_profit_and_drawdown(spark):
    signals = spark.createDataFrame(
        [
            # ends at its exit bar, 5 up; the low of the entry bar itself doesn't stop it
            ("AAA", DAYS[0], "BUY", at(DAYS[0], 0), 100.0, 95.0, 2, at(DAYS[0], 10), 105.0),
            # stopped 10 below its sale price's stop before the exit
            ("AAA", DAYS[1], "SELL", at(DAYS[1], 0), 100.0, 110.0, 2, at(DAYS[1], 10), 90.0),
            # neither stop nor exit
            ("AAA", DAYS[2], "BUY", at(DAYS[2], 0), 100.0, 50.0, 2, None, None),
        ],
        "symbol string, session date, side string, entry_ts timestamp_ntz, entry_close double, stop double, quantity int, exit_ts timestamp_ntz, exit_close double",
    )
    bars = spark.createDataFrame(
        [("AAA", d, at(d, m), low, high) for d in DAYS for m, low, high in ((0, 90.0, 112.0), (5, 99.0, 111.0), (10, 99.0, 106.0), (15, 1.0, 2.0))
         if not (d == DAYS[2] and m == 15)],
        "symbol string, session date, ts timestamp_ntz, low double, high double",
    )
    trades = backtest_trades(signals.withColumn("rules", F.lit("plain")), bars)
    ends = {r["session"]: (r["stopped"], r["end_price"], r["profit"]) for r in trades.collect()}
    assert ends == {DAYS[0]: (False, 105.0, 10.0), DAYS[1]: (True, 110.0, -20.0), DAYS[2]: (False, None, None)}
    assert [tuple(r) for r in backtest_summary(trades).collect()] == [("plain", "AAA", 3, 1, 1, 1, 1, -10.0, 20.0)]
