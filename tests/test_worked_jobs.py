"""Whole jobs on small tables made up for each case, with the expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from barwise.jobs import bars, indicators, orders, runs, signals
from barwise.operators import bars as B
from barwise.operators import recurrences as R
from barwise.sources.tables import table_path, table_schema

DAY = dt.date(2024, 1, 15)


def store(spark, root: str, name: str, rows: list[dict]) -> None:
    """Writes a table with its declared columns; those a row leaves out are null."""
    schema = table_schema(name)
    spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(table_path(root, name))


def at(time: str, day: dt.date = DAY) -> dt.datetime:
    return dt.datetime.combine(day, dt.time.fromisoformat(time))


def bar(symbol: str, time: str, high: float, low: float, close: float, day: dt.date = DAY, fetched: str = "16:00", volume: int = 5) -> dict:
    return {
        "symbol": symbol, "bar_size": "5 mins", "fetched_at": at(fetched), "date": at(time, day).strftime("%Y%m%d  %H:%M:%S"),
        "open": float(close), "high": float(high), "low": float(low), "close": float(close), "volume": volume,
    }


@pytest.fixture(scope="module")
def breakouts(spark, tmp_path_factory) -> str:
    """AAA has fourteen earlier sessions whose true range is always 2; BBB and CCC have none."""
    root = str(tmp_path_factory.mktemp("breakouts"))
    earlier = [bar("AAA", "09:15", 102, 100, 101, DAY - dt.timedelta(days=n)) for n in range(1, 15)]
    today = [
        bar("AAA", "09:15", 102, 100, 101),  # range 99.9 to 102.102
        bar("AAA", "09:20", 102, 100, 102.1),
        bar("AAA", "09:25", 103, 100, 103),
        bar("AAA", "09:25", 103, 100, 90, fetched="15:00"),  # an older reply
        bar("AAA", "10:00", 103, 99, 99.95),
        bar("AAA", "10:05", 100, 99, 99, volume=0),
        bar("AAA", "10:10", 100, 99, 99.5),
        bar("BBB", "09:15", 50, 49, 49.5),
        bar("BBB", "14:55", 60, 49, 60),  # too late
        bar("CCC", "09:15", 50, 49, 49.5),
        bar("CCC", "14:50", 49, 40, 40),
        bar("CCC", "15:05", 49, 40, 41),
        bar("CCC", "15:10", 49, 40, 42),
        bar("CCC", "15:15", 60, 40, 60),
    ]
    store(spark, root, "bar_records", earlier + today)
    return root


def test_prior_day_context(spark, breakouts):
    rows = {(r["symbol"], r["session"]): tuple(r)[2:] for r in indicators.prior_day_context(spark, breakouts).collect()}
    before = lambda n: DAY - dt.timedelta(days=n)
    assert len(rows) == 17
    assert rows["AAA", DAY] == (before(1), 101.0, 2.0)
    assert rows["AAA", before(1)] == (before(2), 101.0, None)  # thirteen sessions don't seed the average
    assert rows["AAA", before(14)] == rows["BBB", DAY] == rows["CCC", DAY] == (None, None, None)


def test_entries(spark, breakouts):
    found = [tuple(r) for r in signals.orb_entries(spark, breakouts).collect()]
    assert found == [("AAA", DAY, at("09:25"), "BUY", 103.0, 2.0, 75, 97.9)]


def test_exits(spark, breakouts):
    found = sorted(tuple(r) for r in signals.orb_exits(spark, breakouts).collect())
    assert found == [
        ("AAA", DAY, "BUY", at("09:25"), at("10:10"), "reversal", 99.5),
        ("CCC", DAY, "SELL", at("14:50"), at("15:10"), "time", 42.0),
    ]


def test_acknowledgements(spark, tmp_path):
    root = str(tmp_path)
    store(spark, root, "intents", [{"parent_id": i, "account": "X", "ts": at("10:00:00")} for i in (1, 4, 7)])
    status = lambda order, account, time, text: {"account": account, "order_id": order, "ts": at(time), "status": text}
    store(spark, root, "order_status", [
        status(1, "X", "10:00:01", "PreSubmitted"), status(1, "X", "10:00:05", "Submitted"), status(1, "X", "10:00:05", "Cancelled"),
        status(4, "X", "10:00:06", "Filled"), status(4, "X", "09:59:59", "Submitted"), status(7, "Y", "10:00:01", "Submitted"),
    ])
    store(spark, root, "executions", [
        {"account": "X", "order_id": 7, "ts": at("10:00:00")}, {"account": "X", "order_id": 5, "ts": at("10:00:01")},
    ])
    found = sorted(tuple(r) for r in orders.order_acknowledgements(spark, root).collect())
    assert found == [("X", 1, True, False, True), ("X", 4, False, False, False), ("X", 7, False, True, True)]


def test_continuous_series_rolls_after_expiry(spark, tmp_path):
    root = str(tmp_path)
    january, february = dt.date(2024, 1, 25), dt.date(2024, 2, 29)
    store(spark, root, "contracts", [
        {"con_id": 1, "symbol": "IDX", "sec_type": "CONTFUT"},
        {"con_id": 2, "symbol": "IDX", "sec_type": "FUT", "local_symbol": "IDXJAN", "expiry": january, "multiplier": 50.0},
        {"con_id": 3, "symbol": "IDX", "sec_type": "FUT", "local_symbol": "IDXFEB", "expiry": february, "multiplier": 50.0},
    ])
    prices = {("IDXJAN", 24): (10.0, 0), ("IDXJAN", 25): (11.0, None), ("IDXJAN", 26): (12.0, 5), ("IDXFEB", 25): (20.0, 5), ("IDXFEB", 26): (21.0, 5)}
    store(spark, root, "bar_records", [
        {"symbol": s, "bar_size": "1 day", "fetched_at": at("16:00"), "date": f"202401{d}", "open": p, "high": p, "low": p, "close": p, "volume": v}
        for (s, d), (p, v) in prices.items()
    ])
    found = sorted((r["session"].day, r["local_symbol"], r["con_id"], r["close"], r["volume"]) for r in runs.continuous_futures_build(spark, root).collect())
    assert found == [(25, "IDXJAN", 2, 11.0, None), (26, "IDXFEB", 3, 21.0, 5)]


def test_quality_report(spark, tmp_path):
    root = str(tmp_path)
    same = bar("AAA", "09:15", 2, 1, 1)
    store(spark, root, "bar_records", [
        same, same, bar("AAA", "09:15", 2, 1, 2, fetched="15:00"), bar("AAA", "09:20", 2, 1, 1, volume=0),
        bar("AAA", "09:20", 2, 1, 1, volume=0, fetched="15:00"), same | {"date": "soon", "volume": None}, same | {"date": "later", "volume": -1, "open": None},
    ])
    [row] = bars.bar_quality_report(spark, root).collect()
    assert row.asDict() == {
        "symbol": "AAA", "bar_size": "5 mins", "rows": 7, "requests": 2, "bad_dates": 2, "zero_volume": 2, "null_volume": 1,
        "negative_volume": 1, "null_open": 1, "repeated": 1, "revised_bars": 1,
    }


def test_quality_report_of_odd_rows(spark):
    """Made-up rows: one time in two layouts, three versions of a bar, signed zeros, NaN and nulls."""
    first, second, nan = at("14:00"), at("15:00"), float("nan")
    rows = [
        ("AAA", first, "20240125  09:15:00", 1.0, 2.0), ("AAA", first, "20240125, 09:15:00", 1.0, 2.0),
        ("AAA", second, "2024-01-25 09:15:00", None, 2.0), ("AAA", second, "20240125  09:15:00", 1.0, 3.0),
        ("AAA", first, "20240125  09:20:00", 0.0, 2.0), ("AAA", first, "20240125  09:20:00", -0.0, 2.0),
        ("AAA", first, "20240125  09:25:00", 1.0, nan), ("AAA", second, "20240125  09:25:00", 1.0, nan),
        ("AAA", first, None, 1.0, 2.0), ("AAA", first, None, 1.0, 2.0), ("AAA", first, "20240132", 1.0, 2.0),
        (None, None, "20240125", 1.0, 2.0), (None, None, "soon", 1.0, 2.0),
    ]
    table = spark.createDataFrame(rows, "symbol string, fetched_at timestamp_ntz, date string, open double, close double").selectExpr(
        "symbol", "'5 mins' as bar_size", "fetched_at", "date", "open", "2D as high", "1D as low", "close", "5L as volume"
    )
    names = ["symbol", "rows", "requests", "bad_dates", "null_open", "repeated", "revised_bars"]
    assert {tuple(r) for r in B.bar_quality_report(table).select(names).collect()} == {("AAA", 11, 2, 3, 1, 2, 1), (None, 2, 1, 1, 0, 0, 0)}
    assert B.bar_quality_report(table.where("false")).count() == 0


@pytest.mark.parametrize("cuts", [[1], [3, 4, 9], [14], [13, 15, 40]])
def test_a_history_in_batches_gives_the_same_numbers(cuts):
    random = np.random.default_rng(3)
    low = 100 + np.cumsum(random.normal(size=60))
    low[[0, 7, 30]] = np.nan  # made-up holes
    bars = np.stack([low + random.random(60), low, low + 0.3])
    for make in (lambda: R.SuperTrend(14, 2.0), lambda: R.AverageTrueRange(14)):
        whole, step = make()(*bars), make()
        parts = [step(*part) for part in np.split(bars, cuts, axis=1)]
        for name, values in whole.items():
            joined = np.concatenate([np.asarray(p[name], object) for p in parts])
            assert all(a == b or (a != a and b != b) for a, b in zip(joined, np.asarray(values, object))), name


def test_grouped_batches_carry_on(spark, breakouts):
    """The same averages whether Spark hands a symbol over in one batch or in pieces of two rows."""
    jobs = (indicators.ema, indicators.atr, indicators.supertrend, indicators.multi_timeframe_trend)
    whole = [sorted(map(str, job(spark, breakouts).collect())) for job in jobs]
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "2")
    try:
        assert [sorted(map(str, job(spark, breakouts).collect())) for job in jobs] == whole
    finally:
        spark.conf.set(setting, usual)
