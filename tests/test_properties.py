"""Properties and worked examples of the operators, on small inputs built here and on the odd tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from barwise.functions.prices import round_to_tick
from barwise.functions.times import parse_bar_time
from barwise.operators import bars as B
from barwise.operators import indicators as I
from barwise.operators import instruments as U
from barwise.operators import orders as O
from barwise.operators import signals as S
from barwise.operators import trend as TR
from barwise.session import run_dir
from barwise.sources import files
from barwise.sources.tables import read_table
from tests.helpers import data_root

BAR_SCHEMA = "symbol string, ts timestamp_ntz, session date, open double, high double, low double, close double, volume bigint"


def _series(n: int, seed: int, symbol: str = "AAA", start=dt.datetime(2024, 1, 2, 9, 15)):
    rnd = random.Random(seed)
    rows, price, ts = [], 100.0, start
    for i in range(n):
        o = price
        c = round(o + rnd.uniform(-1.5, 1.5), 2)
        h = round(max(o, c) + rnd.uniform(0, 1), 2)
        lo = round(min(o, c) - rnd.uniform(0, 1), 2)
        rows.append((symbol, ts, ts.date(), o, h, lo, c, 100 + i))
        price = c
        ts += dt.timedelta(minutes=5)
        if ts.hour == 15 and ts.minute == 30:
            ts = (ts + dt.timedelta(days=1)).replace(hour=9, minute=15)
    return rows


def _brute_seeded(xs, n, alpha):
    out, avg = [], None
    for i, x in enumerate(xs):
        if i < n - 1:
            out.append(0.0)
        elif i == n - 1:
            avg = sum(xs[:n]) / n
            out.append(avg)
        else:
            avg = (1 - alpha) * avg + alpha * x
            out.append(avg)
    return out


def _brute_supertrend(rows, n, m):
    """SuperTrend written straight from its definition, for comparison."""
    h = [r[4] for r in rows]
    lo = [r[5] for r in rows]
    c = [r[6] for r in rows]
    tr = [h[0] - lo[0]] + [max(h[i] - lo[i], abs(h[i] - c[i - 1]), abs(lo[i] - c[i - 1])) for i in range(1, len(rows))]
    atr = _brute_seeded(tr, n, 1 / n)
    up, dn, st = [0.0] * len(rows), [0.0] * len(rows), [0.0] * len(rows)
    for i in range(n, len(rows)):
        bu = (h[i] + lo[i]) / 2 + m * atr[i]
        bl = (h[i] + lo[i]) / 2 - m * atr[i]
        up[i] = bu if (bu < up[i - 1] or c[i - 1] > up[i - 1]) else up[i - 1]
        dn[i] = bl if (bl > dn[i - 1] or c[i - 1] < dn[i - 1]) else dn[i - 1]
        if st[i - 1] == up[i - 1]:
            st[i] = up[i] if c[i] <= up[i] else dn[i]
        elif st[i - 1] == dn[i - 1]:
            st[i] = dn[i] if c[i] >= dn[i] else up[i]
    direction = [None if s <= 0 else ("down" if cc < s else "up") for s, cc in zip(st, c)]
    return st, direction


def test_ema_and_wilder_match_definition(spark):
    rows = _series(60, 1)
    df = spark.createDataFrame(rows, BAR_SCHEMA)
    closes = [r[6] for r in rows]
    got = I.wilder_average(I.ema(df, period=14), period=14).orderBy("ts").select("ema", "wilder").collect()
    want_e = _brute_seeded(closes, 14, 2 / 15)
    want_w = _brute_seeded(closes, 14, 1 / 14)
    for g, e, w in zip(got, want_e, want_w):
        assert math.isclose(g["ema"], e, rel_tol=1e-12, abs_tol=1e-12)
        assert math.isclose(g["wilder"], w, rel_tol=1e-12, abs_tol=1e-12)


def test_short_series_is_all_zero(spark):
    df = spark.createDataFrame(_series(10, 2), BAR_SCHEMA)
    assert {r["ema"] for r in I.ema(df, period=14).collect()} == {0.0}


@pytest.mark.parametrize("seed", [3, 4, 5])
def test_supertrend_matches_definition(spark, seed):
    rows = _series(120, seed)
    df = spark.createDataFrame(rows, BAR_SCHEMA)
    got = I.supertrend(df, 14, 2.0).orderBy("ts").select("st", "direction").collect()
    st, direction = _brute_supertrend(rows, 14, 2.0)
    for g, s, d in zip(got, st, direction):
        assert math.isclose(g["st"], s, rel_tol=1e-12, abs_tol=1e-12)
        assert g["direction"] == d


def test_multi_timeframe_trend_has_no_look_ahead(spark):
    bars = B.clean_bars(read_table(spark, data_root("sf0.01"), "bar_records"))
    bars = bars.filter(F.col("symbol").isin("ORVANTA", "VELSUV"))
    cut = dt.datetime(2024, 2, 14, 11, 40)
    full = TR.multi_timeframe_trend(bars).filter(F.col("ts") < F.lit(cut))
    prefix = TR.multi_timeframe_trend(bars.filter(F.col("ts") < F.lit(cut)))
    cols = ["symbol", "ts", "trend_5", "trend_15", "trend_30", "st_30"]
    assert full.select(*cols).exceptAll(prefix.select(*cols)).count() == 0
    assert prefix.count() == full.count() > 0


def test_signals_do_not_depend_on_partitioning(spark):
    bars = B.clean_bars(read_table(spark, data_root("odd"), "bar_records"))
    one = S.orb_signals(bars.repartition(1))
    many = S.orb_signals(bars.repartition(7, "ts"))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_resampling_composes(spark):
    bars = B.clean_bars(read_table(spark, data_root("sf0.01"), "bar_records"))
    direct = B.resample_bars(bars, 30)
    via_15 = B.resample_bars(B.resample_bars(bars, 15), 30)
    assert direct.exceptAll(via_15).count() == 0 and via_15.exceptAll(direct).count() == 0


@pytest.mark.parametrize(
    "text, expected",
    [
        ("20240105  09:15:00", dt.datetime(2024, 1, 5, 9, 15)),
        ("20240105,09:15:00", dt.datetime(2024, 1, 5, 9, 15)),
        ("20240105 , 09:15:00", dt.datetime(2024, 1, 5, 9, 15)),
        ("05-01-2024 09:15", dt.datetime(2024, 1, 5, 9, 15)),
        ("2024-01-05 09:15:00", dt.datetime(2024, 1, 5, 9, 15)),
        ("20240105", dt.datetime(2024, 1, 5)),
        ("2024-01-05", dt.datetime(2024, 1, 5)),
        ("20240231  09:15:00", None),
        (" 20240105 09:15:00", None),
        ("20240105 09:15", None),
        ("2024-1-5 09:15:00", None),
        ("", None),
        ("nan", None),
        (None, None),
    ],
)
def test_parse_bar_time_cases(spark, text, expected):
    got = spark.createDataFrame([(text,)], "d string").select(parse_bar_time("d").alias("ts")).first()["ts"]
    assert got == expected


@pytest.mark.parametrize(
    "price, expected", [(100.02, 100.00), (100.025, 100.00), (100.03, 100.05), (100.075, 100.10), (100.125, 100.10), (None, None)]
)
def test_round_to_tick_halves_to_even(spark, price, expected):
    got = spark.createDataFrame([(price,)], "p double").select(round_to_tick("p", 0.05).alias("t")).first()["t"]
    assert got == expected


# A listing page made up for the test: an entity, a link inside a cell, a
# short row, a repeated header row, and stray spaces and a newline.
PAGE = (
    "<html><table><tr><td>nav</td></tr></table><table><tr><td>a</td></tr></table>"
    "<table class='t'><thead><tr><th>IB Symbol</th><th>Product Description <br>(more)</th><th>Symbol</th>"
    "<th>Currency</th></tr></thead><tbody>"
    "<tr><td>M&amp;M</td><td><a href='x'>Mahindra &amp; Co</a></td><td>M&amp;M</td><td>INR</td></tr>"
    "<tr><td>ONLY</td><td>three</td><td>INR</td></tr>"
    "<tr><td>IB Symbol</td><td>Product Description</td><td>Symbol</td><td>Currency</td></tr>"
    "<tr><td> SPACED\n</td><td>Spaced Ltd</td><td>SPACED</td><td>INR</td></tr>"
    "</tbody></table></html>"
)
TWO_TABLES = "<html><table><tr><td>x</td></tr></table><table><tr><td>y</td></tr></table></html>"


def test_listing_rows_from_odd_page(spark):
    pages = spark.createDataFrame([(1, "u1", PAGE), (2, "u2", TWO_TABLES)], "page_id bigint, url string, html string")
    rows = [tuple(r) for r in U.listing_rows(pages).orderBy("row_no").collect()]
    assert rows == [
        (1, 1, "M&M", "Mahindra & Co", "M&M", "INR"),
        (1, 3, "IB Symbol", "Product Description", "Symbol", "Currency"),
        (1, 4, " SPACED\n", "Spaced Ltd", "SPACED", "INR"),
    ]
    head = {r["page_id"]: r for r in U.promote_header(pages).collect()}
    assert set(head) == {1}
    assert head[1]["header_ok"] and head[1]["name2"] == "Product Description" and head[1]["name1"] == "IB Symbol"
    kept = U.exclude_symbols(U.listing_rows(pages)).select("symbol").collect()
    assert [r[0] for r in kept] == ["M&M", "SPACED"]


def test_publish_replaces_only_refreshed_symbols(spark):
    store = run_dir(spark, "test-publish")
    t0 = dt.datetime(2024, 1, 2, 9, 15)
    first = spark.createDataFrame(
        [("AAA", t0, 1.0, 1.0, 1.0, 1.0, 1, t0), ("BBB", t0, 2.0, 2.0, 2.0, 2.0, 2, t0)],
        "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume bigint, fetched_at timestamp_ntz",
    )
    files.publish_store(first, store)
    t1 = t0 + dt.timedelta(minutes=5)
    second = spark.createDataFrame(
        [("AAA", t1, 3.0, 3.0, 3.0, 3.0, 3, t1)],
        "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume bigint, fetched_at timestamp_ntz",
    )
    files.publish_store(second, store)
    files.publish_store(second, store)
    got = sorted((r["symbol"], r["close"]) for r in files.read_store(spark, store).collect())
    assert got == [("AAA", 3.0), ("BBB", 2.0)]


def test_bar_files_give_symbol_and_grain_from_names(spark, tmp_path):
    # Bar files made up for the test, named like a collector writes them.
    header = "Date,Open,High,Low,Close,Volume\n"
    (tmp_path / "SBIN_Minute.csv").write_text(header + "20240105  09:15:00,1,2,0.5,1.5,10\n")
    (tmp_path / "NIFTY24JANFUT_Daily.csv").write_text(header + "20240105,1,2,0.5,1.5,\n")
    (tmp_path / "M&M.csv").write_text(header + "2024-01-05 09:20:00,1,2,0.5,1.5,7\nbad,1,1,1,1,1\n")
    got = {(r["symbol"], r["grain"], r["ts_ok"]) for r in files.read_bars_csv(spark, str(tmp_path)).collect()}
    assert got == {
        ("SBIN", "5 mins", True), ("NIFTY24JANFUT", "1 day", True), ("M&M", "5 mins", True), ("M&M", "5 mins", False)
    }


def test_bracket_legs(spark):
    intents = spark.createDataFrame(
        [(30, "ACC", "AAA", dt.datetime(2024, 1, 2, 10), "BUY", 10.0, 100.0, 105.0, None, 98.0, None, None)],
        read_table(spark, data_root("odd"), "intents").schema,
    )
    legs = [r.asDict() for r in O.bracket_orders(intents).orderBy("order_id").collect()]
    assert [(r["order_id"], r["parent_id"], r["action"], r["order_type"], r["transmit"]) for r in legs] == [
        (30, None, "BUY", "LMT", False), (31, 30, "SELL", "LMT", False), (32, 30, "SELL", "STP", True)
    ]
    assert (legs[1]["limit_price"], legs[2]["aux_price"]) == (105.0, 98.0)
    assert O.order_legs(intents).count() == 3


@pytest.mark.parametrize("name, key", [
    ("latest_bars", ["symbol", "rank"]), ("orb_exits", ["symbol", "session"]), ("account_summary", ["account", "currency"]),
    ("orb_signals_from_files", ["symbol", "session"]), ("orb_walk_forward", ["symbol", "session"]),
])
def test_odd_tables_give_one_row_for_each_key(spark, name, key):
    """Nulls, repeated rows and repeated keys in the tables repeat nothing in the results."""
    from barwise import jobs

    rows = jobs.find(name)(spark, data_root("odd")).select(key).collect()
    assert len(rows) == len(set(rows)) and all(None not in r for r in rows)


def test_data_root_from_environment():
    assert os.path.isdir(data_root("sf0.001"))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_block_evaluation_equals_sequential(spark, dataset):
    bars = B.clean_bars(read_table(spark, data_root(dataset), "bar_records")).select("symbol", "ts", "high", "low", "close")
    # Blank out some closes so skipped rows are covered too.
    holes = bars.withColumn("close", F.when(F.abs(F.xxhash64("ts", "symbol")) % 13 == 0, F.lit(None)).otherwise(F.col("close")))
    for fn in (I.ema, I.wilder_average):
        a = fn(holes.select("symbol", "ts", "close"))
        b = fn(holes.select("symbol", "ts", "close"), method="blocks")
        col = a.columns[-1]
        j = a.alias("a").join(b.alias("b"), ["symbol", "ts"], "full")
        close = (F.col(f"a.{col}").isNull() & F.col(f"b.{col}").isNull()) | (
            F.abs(F.col(f"a.{col}") - F.col(f"b.{col}")) <= F.abs(F.col(f"a.{col}")) * 1e-9 + 1e-9
        )
        assert j.filter(~close).count() == 0
        assert a.count() == b.count() == holes.count()
    sa = I.atr(bars).select("symbol", "ts", "tr", F.col("atr").alias("a1"))
    sb = I.atr(bars, method="blocks").select("symbol", "ts", F.col("atr").alias("a2"))
    j = sa.join(sb, ["symbol", "ts"])
    assert j.count() == bars.count()
    assert j.filter(F.abs(F.col("a1") - F.col("a2")) > F.abs(F.col("a1")) * 1e-9 + 1e-9).count() == 0


def test_bid_and_ask_bars(spark):
    from barwise.operators import ticks as TK

    # Quote ticks made up for the test: a redelivered bid, a no-data bid (-1) and an ask.
    t = dt.datetime(2024, 1, 2, 9, 15, 1)
    quotes = spark.createDataFrame(
        [(1, "AAA", t, 1, 10.0, None), (1, "AAA", t, 1, 10.0, None), (2, "AAA", t + dt.timedelta(seconds=20), 1, -1.0, None),
         (3, "AAA", t + dt.timedelta(seconds=30), 1, 9.5, None), (4, "AAA", t + dt.timedelta(seconds=40), 2, 11.0, None)],
        "seq bigint, symbol string, ts timestamp_ntz, field int, price double, size bigint",
    )
    bid = [tuple(r) for r in TK.bars_by_basis(None, quotes, 60, "bid").collect()]
    assert bid == [("AAA", dt.datetime(2024, 1, 2, 9, 15), 10.0, 10.0, 9.5, 9.5)]
    ask = [tuple(r) for r in TK.bars_by_basis(None, quotes, 60, "ask").collect()]
    assert ask == [("AAA", dt.datetime(2024, 1, 2, 9, 15), 11.0, 11.0, 11.0, 11.0)]


def test_flatten_only_exiting_positions(spark):
    from barwise.operators import records as R

    positions = read_table(spark, data_root("odd"), "positions")
    latest = R.latest_positions(positions)
    some = latest.filter(F.col("position") != 0).select("account", "symbol").limit(3)
    orders = O.flatten_orders(latest, some)
    assert orders.count() == 3
    assert O.flatten_orders(latest).count() >= orders.count()


def test_resolve_with_exchange(spark):
    contracts = read_table(spark, data_root("odd"), "contracts")
    watch = read_table(spark, data_root("odd"), "watchlist")
    plain = U.resolve_contracts(watch, contracts)
    any_exchange = U.resolve_contracts(watch.withColumn("exchange", F.lit(None).cast("string")), contracts)
    assert plain.exceptAll(any_exchange).count() == 0 and any_exchange.exceptAll(plain).count() == 0
    nse = U.resolve_contracts(watch.withColumn("exchange", F.lit("NSE")), contracts)
    assert nse.filter(F.col("exchange").isNotNull() & (F.col("exchange") != "NSE")).count() == 0
    assert nse.filter(F.col("match_count") > 1).count() <= plain.filter(F.col("match_count") > 1).count()


def _python_parse(text):
    """Bar time parsing written plainly in Python, for comparison."""
    import re

    if text is None:
        return None
    squeezed = re.sub(r"[ ,]+", " ", text)
    layouts = (
        (r"(\d{4})(\d{2})(\d{2}) (\d{2}):(\d{2}):(\d{2})", (0, 1, 2, 3, 4, 5)),
        (r"(\d{4})(\d{2})(\d{2})", (0, 1, 2)),
        (r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})", (0, 1, 2, 3, 4, 5)),
        (r"(\d{4})-(\d{2})-(\d{2})", (0, 1, 2)),
        (r"(\d{2})-(\d{2})-(\d{4}) (\d{2}):(\d{2})", (2, 1, 0, 3, 4)),
    )
    for pattern, order in layouts:
        m = re.fullmatch(pattern, squeezed, flags=re.ASCII)
        if m:
            parts = [int(m.group(i + 1)) for i in order]
            try:
                return dt.datetime(*parts)
            except ValueError:
                return None
    return None


def test_parse_bar_time_matches_plain_python(spark):
    rnd = random.Random(7)
    alphabet = "0123456789-: ,"
    texts = []
    for _ in range(1500):
        texts.append("".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 22))))
    for _ in range(1500):
        d = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rnd.randint(-10**6, 10**6))
        fmt = rnd.choice(["%Y%m%d  %H:%M:%S", "%Y%m%d %H:%M:%S", "%Y%m%d,%H:%M:%S", "%d-%m-%Y %H:%M", "%Y-%m-%d %H:%M:%S", "%Y%m%d", "%Y-%m-%d"])
        t = d.strftime(fmt)
        if rnd.random() < 0.3:
            i = rnd.randrange(len(t))
            t = t[:i] + rnd.choice("0123456789 ,-:") + t[i + 1:]
        texts.append(t)
    texts += ["20240230  09:15:00", "20241301", "29-02-2023 10:00", "29-02-2024 10:00", "2024-02-29", "20240101 24:00:00"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, d string")
    got = {r["i"]: r["ts"] for r in df.select("i", parse_bar_time("d").alias("ts")).collect()}
    bad = [(t, got[i], _python_parse(t)) for i, t in enumerate(texts) if got[i] != _python_parse(t)]
    assert bad == []


def test_round_to_tick_matches_python(spark):
    rnd = random.Random(11)
    prices = [round(rnd.uniform(1, 5000), rnd.choice([2, 3, 4])) for _ in range(5000)]
    prices += [k * 0.025 for k in range(1, 4001)]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(prices)], "i int, p double")
    got = {r["i"]: r["t"] for r in df.select("i", round_to_tick("p", 0.05).alias("t")).collect()}
    bad = [(p, got[i], round(round(p / 0.05) * 0.05, 2)) for i, p in enumerate(prices) if got[i] != round(round(p / 0.05) * 0.05, 2)]
    assert bad == []


def test_signals_of_a_symbol_ignore_other_symbols(spark):
    bars = B.clean_bars(read_table(spark, data_root("odd"), "bar_records"))
    alone = S.orb_signals(bars.filter(F.col("symbol") == "ORVANTA"))
    together = S.orb_signals(bars).filter(F.col("symbol") == "ORVANTA")
    assert alone.count() > 0
    assert alone.exceptAll(together).count() == 0 and together.exceptAll(alone).count() == 0
