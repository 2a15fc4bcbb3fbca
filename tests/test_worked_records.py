"""Indicators, latest-state views and order legs on rows made up for each case, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from barwise.jobs import indicators, orders
from tests.test_worked_jobs import DAY, at, bar, store


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_windows_count_rows_and_start_at_zero(spark, tmp_path):
    closes = [10.0, 12.0, 11.0, 15.0]
    store(spark, str(tmp_path), "bar_records", [bar("AAA", f"09:{15 + 5 * i}", c + 1, c - 1, c) for i, c in enumerate(closes)])
    by_time = lambda df, column: [r[column] for r in sorted(df.collect(), key=lambda r: r["ts"])]
    assert by_time(indicators.sma(spark, str(tmp_path), 3), "sma") == pytest.approx([0, 0, 11, 38 / 3])
    assert by_time(indicators.rolling_stddev(spark, str(tmp_path), 3), "stddev") == pytest.approx([0, 0, 1, (13 / 3) ** 0.5])
    # the gap from the previous close counts where it exceeds the bar's own range
    assert by_time(indicators.true_range(spark, str(tmp_path)), "tr") == [2, 3, 2, 5]


def test_session_range_and_gate(spark, tmp_path):
    """Fourteen days with a true range of 4 before; three quarters of it are used up at 09:25."""
    before = [bar("AAA", "09:15", 104, 100, 102, DAY - dt.timedelta(days=n)) for n in range(1, 15)]
    today = [bar("AAA", "09:15", 103, 102, 102), bar("AAA", "09:20", 105, 102, 104), bar("AAA", "09:25", 104, 101.5, 103)]
    store(spark, str(tmp_path), "bar_records", before + today)
    ranges = [(r["ts"], r["session_high"], r["session_low"], r["prior_close"], r["session_tr"]) for r in indicators.session_true_range(spark, str(tmp_path)).collect() if r["session"] == DAY]
    assert sorted(ranges) == [(at("09:15"), 103, 102, 102, 1), (at("09:20"), 105, 102, 102, 3), (at("09:25"), 105, 101.5, 102, 3.5)]
    allowed = {r["ts"]: r["allowed"] for r in indicators.atr_consumed_gate(spark, str(tmp_path)).collect() if r["ts"] >= at("00:00")}
    assert allowed == {at("09:15"): True, at("09:20"): True, at("09:25"): False}


def test_latest_positions_and_orders_left_on_flat_ones(spark, tmp_path):
    root = str(tmp_path)
    held = lambda seq, symbol, time, position, cost: {"seq": seq, "account": "X", "symbol": symbol, "ts": at(time), "position": position, "avg_cost": cost}
    store(spark, root, "positions", [
        held(1, "AAA", "10:00", 5.0, 7.0), held(2, "AAA", "09:00", -5.0, 8.0), held(3, "BBB", "10:00", -2.0, 1.0), held(4, "BBB", "10:00", 0.0, 0.0), held(5, "CCC", "10:00", -3.0, 2.0),
    ])
    assert rows(orders.latest_positions(spark, root)) == [
        ("X", "AAA", 5.0, 7.0, "long", at("10:00")), ("X", "BBB", 0.0, 0.0, "flat", at("10:00")), ("X", "CCC", -3.0, 2.0, "short", at("10:00")),
    ]
    status = lambda seq, order, symbol, time, text, api=True: {"seq": seq, "account": "X", "order_id": order, "symbol": symbol, "ts": at(time), "status": text, "is_api": api}
    store(spark, root, "order_status", [
        status(1, 1, "BBB", "10:00", "PreSubmitted"), status(2, 2, "BBB", "10:01", "Submitted"), status(3, 3, "BBB", "10:02", "Submitted"), status(4, 3, "BBB", "10:02", "Filled"),
        status(5, 4, "AAA", "10:00", "Submitted"), status(6, 5, "AAA", "11:00", "Cancelled", False), status(7, 3, "BBB", "10:09", "Cancelled"),
    ])
    assert rows(orders.orders_to_cancel(spark, root)) == [("X", "BBB", 1, "PreSubmitted"), ("X", "BBB", 2, "Submitted")]
    assert rows(orders.latest_open_orders(spark, root)) == [("X", "AAA", 4), ("X", "BBB", 2)]
    assert rows(orders.completed_orders(spark, root)) == [("X", 3, "BBB", "Filled", at("10:02"), DAY)]
    assert {r["order_id"]: r["status"] for r in orders.latest_order_status(spark, root).collect()} == {
        1: "PreSubmitted", 2: "Submitted", 3: "Cancelled", 4: "Submitted", 5: "Cancelled",
    }


def test_quotes_summary_and_fills(spark, tmp_path):
    root = str(tmp_path)
    tick = lambda seq, time, field, price: {"seq": seq, "symbol": "AAA", "ts": at(time), "field": field, "price": price}
    store(spark, root, "quote_ticks", [
        tick(1, "10:00", 1, 9.0), tick(2, "10:00", 1, 8.0), tick(3, "09:00", 1, 7.0), tick(4, "10:00", 2, -1.0), tick(5, "10:01", 2, None),
        tick(6, "10:00", 66, 3.0), tick(7, "10:02", 75, 4.0), tick(8, "10:03", 14, 5.0), tick(9, "10:00", 9, 6.0),
    ])
    [quote] = orders.quote_snapshot(spark, root).collect()
    assert quote.asDict() == {"symbol": "AAA", "bid": 8.0, "ask": -1.0, "last": None, "high": None, "low": None, "close": 6.0, "delayed": 4.0}
    value = lambda seq, tag, text, currency="INR": {"seq": seq, "account": "X", "ts": at("10:00"), "tag": tag, "value": text, "currency": currency}
    store(spark, root, "account_values", [
        value(1, "BuyingPower", "5"), value(2, "BuyingPower", " 1.5e3 "), value(3, "AvailableFunds", "7"), value(4, "AvailableFunds", "12d"), value(5, "AccountType", "x", "BASE"),
    ])
    assert rows(orders.account_summary(spark, root)) == [("X", "INR", None, 1500.0, None)]
    fill = lambda i, con: {"exec_id": i, "account": "X", "order_id": 1, "con_id": con, "ts": at("10:00"), "shares": 2.0, "last_liquidity": 1}
    store(spark, root, "executions", [fill("a", 1), fill("a", 1), fill("b", 2)])
    store(spark, root, "contracts", [{"con_id": 1, "symbol": "AAA", "local_symbol": "AAA-EQ", "sec_type": "STK", "exchange": "NSE", "has_options": True}])
    assert rows(orders.execution_report(spark, root)) == [
        ("a", "X", 1, 1, "AAA", "AAA-EQ", "STK", at("10:00"), 2.0, 1), ("b", "X", 1, 2, None, None, None, at("10:00"), 2.0, 1),
    ]


def test_order_legs(spark, tmp_path):
    request = {"account": "X", "symbol": "AAA", "ts": at("10:00"), "action": "BUY", "quantity": 100.0}
    stop = {"stop_price": 95.0}
    scale = {"limit_price": 100.0, "target1": 110.0, "target2": 115.0, "trigger_price": 108.0, "adjusted_stop_price": 101.0}
    store(spark, str(tmp_path), "intents", [
        request | {"parent_id": 1}, request | {"parent_id": 4, "limit_price": 99.0}, request | stop | {"parent_id": 7, "action": "SELL"}, request | stop | scale | {"parent_id": 10},
    ])
    assert rows(orders.single_orders(spark, str(tmp_path))) == [
        ("X", 1, None, "AAA", "BUY", "MKT", 100.0, None, None, True), ("X", 4, None, "AAA", "BUY", "LMT", 100.0, 99.0, None, True),
    ]
    assert rows(orders.orders_with_stop(spark, str(tmp_path))) == [
        ("X", 7, None, "AAA", "SELL", "MKT", 100.0, None, None, False), ("X", 8, 7, "AAA", "BUY", "STP", 100.0, None, 95.0, True),
    ]
    none = (None,) * 5
    assert rows(orders.scale_bracket_orders(spark, str(tmp_path))) == [
        ("X", 10, None, "AAA", "BUY", "LMT", 100.0, 100.0, None, False, *none),
        ("X", 11, 10, "AAA", "SELL", "LMT", 100.0, 110.0, None, False, 40, 60, 5.0, None, None),
        ("X", 12, 10, "AAA", "SELL", "STP", 100.0, None, 95.0, True, None, None, None, 108.0, 101.0),
    ]


def page(*tables: str) -> str:
    return "<html><table><tr><td>a</td></tr></table>" + "".join(tables) + "</html>"


ROW = "<tr><td>1</td><td>2</td><td>3</td><td>{}</td></tr>"
PAGES = {
    "references": (page("<TABLE></TABLE>", f"<table class='x'>{ROW.format('&#8211;&#x20AC;&eacute;&amp;lt;&nbsp;&nope;&#0;&')}</table>"), ["–€é&lt; &nope;�&"]),
    "a nested table's cells are text": (page("<table></table>", f"<table>{ROW.format('x<table>' + ROW.format('y') + '</table>z')}{ROW.format(5)}</table>", ROW.format("no")), ["x123yz", "5"]),
    "nested tables count in order of their starts": (page("<table><tr><td><table >" + ROW.format("in") + "</table></td></tr>" + ROW.format("out") + "</table>"), ["in"]),
    "comments": (page("<!-- <table> -->", "<table><!-- </table> --></table>", f"<table>{ROW.format('a<!-- <td> -->b')}<!-- {ROW.format('no')} --></table>"), ["ab"]),
    "left-out end tags": (page("<table></table>", "<table><tbody><tr><td>1<td>2<td>3<td>4<tr><th>1<th>2<tr><td>1<td>2<td>3<td>5</table>"), ["4", "5"]),
    "fewer tables": (page("<table></table>", ROW.format(1)), []),
    "never closed": (page("<table></table>", f"<table>{ROW.format(7)}"), ["7"]),
}


@pytest.mark.parametrize("case", PAGES)
def test_table_cells_of_odd_pages(spark, case):
    from barwise.operators.instruments import extract_html_table

    html, expected = PAGES[case]
    found = extract_html_table(spark.createDataFrame([(1, html)], "page_id long, html string")).orderBy("row_no").collect()
    assert [r["cells"][3] for r in found] == expected
