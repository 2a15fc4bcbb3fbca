"""Daily statements, incident lists, gap lists and backtests made from the cleaned tables."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.functions.times import DATETIME_FORMATS
from barwise.operators.bars import INTRADAY, with_ts
from barwise.operators.indicators import per_symbol
from barwise.operators.records import latest, latest_order_status, parse_number

#: What a broker sends for a number that isn't set.
UNSET = 1.7976931348623157e308
#: Gateway codes about single orders.
REJECTED, CANCELLED, CANCEL_REFUSED, WARNINGS = 201, 202, 206, (399, 2137)
SESSION_BARS = 75


def number_set(value: Column) -> Column:
    """The number, or null if it is unset or not a number."""
    return F.when(~F.isnan(value) & (F.abs(value) < UNSET), value)


def account_day_statement(order_status: DataFrame, account_values: DataFrame, positions: DataFrame) -> DataFrame:
    """One row per account and day on which some order had its latest status.

    Funds and open positions are those known at the end of the day, however
    old.  They are first reduced to one row per account and day, so the running
    totals go over days, not over reports.
    """
    newest = F.struct("ts", "seq")
    commission = number_set(F.col("commission"))
    orders = order_status.groupBy("account", "order_id").agg(
        F.max_by(F.struct("ts", "status", "filled", "avg_fill_price"), newest).alias("last"),
        F.max_by(commission, F.when(commission.isNotNull(), newest)).alias("commission"),
    )
    by_day = orders.groupBy("account", F.to_date("last.ts").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("last.status") == "Filled").alias("filled"),
        F.count_if(F.col("last.status") == "Cancelled").alias("cancelled"),
        F.sum(F.col("last.filled") * F.col("last.avg_fill_price")).alias("turnover"),
        F.coalesce(F.sum("commission"), F.lit(0.0)).alias("commission"),
    )
    funds = (
        account_values.filter((F.col("tag") == "AvailableFunds") & (F.col("currency") == "INR"))
        .groupBy("account", F.to_date("ts").alias("day"))
        .agg(F.max_by(F.struct(number_set(parse_number("value")).alias("amount")), newest).alias("funds"))
    )
    held = positions.groupBy("account", "symbol", F.to_date("ts").alias("day")).agg(
        (F.max_by("position", newest) != 0).cast("int").alias("open")
    )
    earlier = F.lag("open", 1, 0).over(Window.partitionBy("account", "symbol").orderBy("day"))
    changes = held.select("account", "day", (F.col("open") - earlier).alias("change")).groupBy("account", "day").agg(
        F.sum("change").alias("change")
    )
    upto = Window.partitionBy("account").orderBy("day")
    return (
        by_day.join(funds, ["account", "day"], "full").join(changes, ["account", "day"], "full")
        .withColumn("available_funds", F.last("funds", ignorenulls=True).over(upto)["amount"])
        .withColumn("open_positions", F.coalesce(F.sum("change").over(upto), F.lit(0)))
        .filter(F.col("orders").isNotNull())
        .select(
            "account", "day", "orders", "filled", "cancelled", "turnover", "commission", "available_funds", "open_positions"
        )
    )


def order_incident_report(messages: DataFrame, intents: DataFrame, order_status: DataFrame) -> DataFrame:
    """One row per order that drew a gateway message, with its request and current status.

    An order belongs to the request with its id, or to one whose id is one or
    two lower, as children are numbered; the closest counts.
    """
    code = F.col("code")
    incidents = (
        messages.filter(code.isin(REJECTED, CANCELLED, CANCEL_REFUSED, *WARNINGS))
        .dropDuplicates(["seq"])
        .groupBy(F.col("req_id").alias("order_id"))
        .agg(
            F.bool_or(code == REJECTED).alias("rejected"),
            F.bool_or(code == CANCELLED).alias("cancelled"),
            F.bool_or(code == CANCEL_REFUSED).alias("cancel_refused"),
            F.count_if(code.isin(*WARNINGS)).alias("warnings"),
            F.max_by("message", F.struct("ts", "seq")).alias("last_message"),
        )
    )
    legs = intents.select(
        "parent_id", "account", "symbol", F.explode(F.sequence(F.col("parent_id"), F.col("parent_id") + 2)).alias("order_id")
    )
    requests = legs.groupBy("order_id").agg(F.max(F.struct("parent_id", "account", "symbol")).alias("request"))
    status = latest_order_status(order_status).select("account", "order_id", F.col("status").alias("latest_status"))
    return (
        incidents.join(requests, "order_id", "left")
        .select(
            "order_id", "request.parent_id", "request.account", "request.symbol",
            "rejected", "cancelled", "cancel_refused", "warnings", "last_message",
        )
        .join(status, ["account", "order_id"], "left")
        .select(
            "order_id", "parent_id", "account", "symbol", "rejected", "cancelled", "cancel_refused", "warnings",
            "last_message", "latest_status",
        )
    )


def bar_backfill_plan(records: DataFrame) -> DataFrame:
    """Longest runs of five-minute bars that no reply has brought in finished form.

    Expected are 75 bars from 09:15 on every day on which any symbol has a row,
    from the symbol's own first day to its last.
    """
    rows = with_ts(records.filter(F.col("bar_size") == INTRADAY), "date", DATETIME_FORMATS).filter("ts is not null")
    rows = rows.select("symbol", "ts", F.to_date("ts").alias("session"), "fetched_at")
    opening = F.col("session").cast("timestamp_ntz") + F.expr("INTERVAL '09:15' HOUR TO MINUTE")
    micros = F.timestamp_diff("MICROSECOND", opening, F.col("ts"))
    slot = (micros / 300_000_000).cast("int")
    finished = F.col("ts") + F.expr("INTERVAL 5 MINUTES") <= F.col("fetched_at")
    on_grid = (micros % 300_000_000 == 0) & micros.between(0, (SESSION_BARS - 1) * 300_000_000)
    held = rows.groupBy("symbol", "session").agg(F.collect_set(F.when(finished & on_grid, slot)).alias("held"))
    days = held.groupBy("symbol").agg(F.sequence(F.min("session"), F.max("session")).alias("days"))
    expected = days.select("symbol", F.explode("days").alias("session")).join(
        held.select("session").distinct(), "session", "left_semi"
    )
    every = F.sequence(F.lit(0), F.lit(SESSION_BARS - 1))
    missing = expected.join(held, ["symbol", "session"], "left").select(
        "symbol", "session", F.posexplode(F.array_except(every, F.coalesce("held", F.array().cast("array<int>")))).alias("n", "slot")
    )
    start = lambda c: opening + F.make_dt_interval(mins=c * 5)
    return (
        missing.groupBy("symbol", "session", F.col("slot") - F.col("n"))
        .agg(F.min("slot").alias("first"), F.max("slot").alias("last"), F.count(F.lit(1)).alias("missing_bars"))
        .select("symbol", "session", start(F.col("first")).alias("gap_start"), start(F.col("last")).alias("gap_end"), "missing_bars")
    )


def backtest_trades(signals: DataFrame, bars: DataFrame) -> DataFrame:
    """Signals with the time, price and profit at which each trade ended, stop included.

    The stop counts from the bar after the entry to the exit bar, or to the end
    of the session; an entry that meets neither stays open.
    """
    keys = ["symbol", "session"]
    hit = F.when(F.col("side") == "BUY", F.col("low") <= F.col("stop")).otherwise(F.col("high") >= F.col("stop"))
    watched = (F.col("ts") > F.col("entry_ts")) & (F.col("exit_ts").isNull() | (F.col("ts") <= F.col("exit_ts")))
    stops = (
        bars.select(*keys, "ts", "low", "high")
        .join(signals.select(*keys, "side", "stop", "entry_ts", "exit_ts"), keys)
        .filter(watched & hit)
        .groupBy(*keys)
        .agg(F.min("ts").alias("stop_ts"))
    )
    stopped = F.col("stop_ts").isNotNull()
    gain = (F.col("end_price") - F.col("entry_close")) * F.col("quantity")
    return (
        signals.join(stops, keys, "left")
        .withColumn("stopped", stopped)
        .withColumn("end_ts", F.coalesce("stop_ts", "exit_ts"))
        .withColumn("end_price", F.when(stopped, F.col("stop")).otherwise(F.col("exit_close")))
        .withColumn("profit", F.when(F.col("side") == "BUY", gain).otherwise(-gain))
        .drop("stop_ts")
    )


def backtest_summary(trades: DataFrame) -> DataFrame:
    """Entries, outcomes, profit and drawdown per rule set and symbol; a symbol trades once a session at most."""
    upto = Window.partitionBy("rules", "symbol").orderBy("session")
    running = trades.withColumn("running", F.coalesce(F.sum("profit").over(upto), F.lit(0.0)))
    fall = F.greatest(F.max("running").over(upto), F.lit(0.0)) - F.col("running")
    return running.withColumn("fall", fall).groupBy("rules", "symbol").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if("stopped").alias("stopped"),
        F.count_if(F.col("end_ts").isNull()).alias("open_trades"),
        F.count_if(F.col("profit") > 0).alias("wins"),
        F.count_if(F.col("profit") < 0).alias("losses"),
        F.coalesce(F.sum("profit"), F.lit(0.0)).alias("profit"),
        F.max("fall").alias("max_drawdown"),
    )


def walk_forward(trades: DataFrame, lengths: tuple[int, ...] = (5, 10, 30)) -> DataFrame:
    """What each session earns with the opening-range length that had earned most before it.

    ``trades`` has (minutes, symbol, session, profit); open ones have no profit and
    don't count.  One row per (symbol, session) with a trade of any length, from the
    symbol's second such session on.  Of equally good lengths the shortest is
    chosen.  Profits and their totals are rounded to 0.01 before they are compared.
    """
    cents = lambda c: F.round(c, 2)
    earned = lambda n: cents(F.coalesce(F.sum(F.when(F.col("minutes") == n, cents("profit"))), F.lit(0.0)))
    sessions = trades.where("profit is not null").groupBy("symbol", "session").agg(*[earned(n).alias(f"_{n}") for n in lengths])
    earlier = Window.partitionBy("symbol").orderBy("session").rowsBetween(Window.unboundedPreceding, -1)
    choices = [
        F.struct(cents(F.sum(f"_{n}").over(earlier)).alias("total"), F.lit(-n).alias("minus"), F.col(f"_{n}").alias("profit"))
        for n in lengths
    ]
    return sessions.withColumn("best", F.array_max(F.array(*choices))).where("best.total is not null").select(
        "symbol", "session", (-F.col("best.minus")).alias("chosen_minutes"), F.col("best.total").alias("past_profit"),
        "best.profit", F.greatest(*[f"_{n}" for n in lengths]).alias("best_profit"),
    )


def execution_costs(intents: DataFrame, order_status: DataFrame, quote_ticks: DataFrame) -> DataFrame:
    """What each filled parent order cost against the midpoint quoted when it was requested.

    Requests and quotes of a symbol and day are put into one sequence, where each
    request takes the latest bid and ask at or before it.  Without both, mid and cost
    are null.  A positive cost is a loss.
    """
    fills = latest(order_status, ["account", "order_id"], ["filled", "avg_fill_price"]).where("filled > 0")
    filled = intents.select("parent_id", "account", "symbol", "ts", "action").distinct().join(
        fills.withColumnRenamed("order_id", "parent_id"), ["account", "parent_id"]
    )
    quotes = quote_ticks.where(F.col("field").isin(1, 2) & (F.col("price") > 0)).select("symbol", "ts", "seq", "field", "price")
    request = F.struct("parent_id", "account", "action", "filled", "avg_fill_price")
    rows = quotes.unionByName(filled.select("symbol", "ts", request.alias("request")), allowMissingColumns=True)
    until = Window.partitionBy("symbol", F.to_date("ts")).orderBy("ts", F.col("request").isNotNull(), "seq").rowsBetween(
        Window.unboundedPreceding, 0
    )
    latest_of = lambda field: F.last(F.when(F.col("field") == field, F.col("price")), ignorenulls=True).over(until)
    priced = rows.withColumn("bid", latest_of(1)).withColumn("ask", latest_of(2)).where("request is not null")
    priced = priced.select("symbol", "request.*", "bid", "ask", ((F.col("bid") + F.col("ask")) / 2).alias("mid"))
    paid = (F.col("avg_fill_price") - F.col("mid")) * F.col("filled")
    priced = priced.withColumn("cost", F.when(F.col("action") == "BUY", paid).otherwise(-paid))
    return priced.select(
        "parent_id", "account", "symbol", "action", "filled", "avg_fill_price", "bid", "ask", "mid",
        F.round("cost", 4).alias("cost"), F.round(10000 * F.col("cost") / (F.col("mid") * F.col("filled")), 4).alias("cost_bps"),
    )


def order_trades(intents: DataFrame, order_status: DataFrame) -> DataFrame:
    """(account, symbol, ts, order_id, quantity, price) of every order with fills; sold quantities are negative.

    An order belongs to the request with its id, or to one whose id is one or two
    lower, as children are numbered; the closest counts.  Children trade on the
    other side.  Orders without a request are left out.
    """
    filled = latest(order_status, ["account", "order_id"], ["filled", "avg_fill_price", "ts"]).where("filled > 0")
    legs = intents.select(
        "account", "symbol", "action", "parent_id", F.explode(F.sequence(F.col("parent_id"), F.col("parent_id") + 2)).alias("order_id")
    )
    owners = legs.groupBy("account", "order_id").agg(F.max(F.struct("parent_id", "symbol", "action")).alias("request"))
    buys = (F.col("request.action") == "BUY") == (F.col("order_id") == F.col("request.parent_id"))
    return filled.join(owners, ["account", "order_id"]).select(
        "account", "request.symbol", "ts", "order_id",
        F.when(buys, F.col("filled")).otherwise(-F.col("filled")).alias("quantity"), F.col("avg_fill_price").alias("price"),
    )


class Ledger:
    """Position, average cost and realised profit of one account and symbol after each of its trades."""

    def __init__(self) -> None:
        self.position = self.cost = self.realised = 0.0

    def __call__(self, trades: pd.DataFrame) -> dict[str, list[float | None]]:
        after = []
        for quantity, price in zip(trades["quantity"].tolist(), trades["price"].tolist()):
            held, self.position = self.position, self.position + quantity
            if held * quantity >= 0:
                self.cost = (held * self.cost + quantity * price) / self.position
            else:
                closed = min(abs(held), abs(quantity))
                self.realised += (price - self.cost) * (closed if held > 0 else -closed)
                if abs(quantity) > abs(held):
                    self.cost = price
            after.append((self.position, self.cost if self.position else None, self.realised))
        return dict(zip(("position", "avg_cost", "realised_profit"), map(list, zip(*after))))


def trade_ledger(trades: DataFrame) -> DataFrame:
    """``trades`` as from :func:`order_trades`, with position, avg_cost and realised_profit after each, from a flat start."""
    fields = [T.StructField(c, T.DoubleType()) for c in ("position", "avg_cost", "realised_profit")]
    return per_symbol(trades, ["account", "symbol"], ["ts", "order_id"], fields, Ledger)


def realised_profits(ledger: DataFrame) -> DataFrame:
    """Number of trades, realised profit, open quantity and average cost per (account, symbol)."""
    last = F.max_by(F.struct("position", "avg_cost", "realised_profit"), F.struct("ts", "order_id"))
    return ledger.groupBy("account", "symbol").agg(F.count(F.lit(1)).alias("trades"), last.alias("last")).select(
        "account", "symbol", "trades", F.round("last.realised_profit", 4).alias("realised_profit"),
        F.col("last.position").alias("open_quantity"), "last.avg_cost",
    )
