"""Reports over the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.jobs.signals import shared_clean, trend_signal_table
from barwise.operators import calendar as trading_calendar
from barwise.operators import context as C
from barwise.operators import reports as R
from barwise.operators import signals as S
from barwise.session import materialize
from barwise.sources.tables import read_table


def account_day_statement(spark: SparkSession, root: str) -> DataFrame:
    """End-of-day statement per account: orders, turnover, commission, funds and open positions."""
    return R.account_day_statement(*(read_table(spark, root, t) for t in ("order_status", "account_values", "positions")))


def order_incident_report(spark: SparkSession, root: str) -> DataFrame:
    """Orders that were rejected, cancelled or warned about, with the last message and current status."""
    return R.order_incident_report(*(read_table(spark, root, t) for t in ("messages", "intents", "order_status")))


def bar_backfill_plan(spark: SparkSession, root: str) -> DataFrame:
    """Gaps in every symbol's five-minute history that are still to be fetched."""
    return R.bar_backfill_plan(read_table(spark, root, "bar_records"))


TRADE_COLUMNS = ("symbol", "session", "side", "entry_ts", "entry_close", "stop", "quantity", "exit_ts", "exit_close")


def orb_backtest_run(spark: SparkSession, root: str) -> DataFrame:
    """Backtest of the plain and the trend-filtered breakout rules per symbol; writes the single trades."""
    bars = shared_clean(spark, root)
    context = materialize(C.prior_day_context(bars), "prior_day_context")
    plain = S.with_stops(S.orb_signals(bars), context)
    trades = [
        R.backtest_trades(signals.select(F.lit(rules).alias("rules"), *TRADE_COLUMNS), bars)
        for rules, signals in (("plain", plain), ("trend", trend_signal_table(bars, context)))
    ]
    return R.backtest_summary(materialize(trades[0].unionByName(trades[1]), "backtest_trades"))


def orb_walk_forward(spark: SparkSession, root: str, lengths: tuple[int, ...] = (5, 10, 30)) -> DataFrame:
    """What the opening-range length with the best profit so far earns next, per symbol and session; writes the single trades."""
    bars = shared_clean(spark, root)
    context = materialize(C.prior_day_context(bars), "prior_day_context")
    trades = [
        R.backtest_trades(S.with_stops(S.orb_signals(bars, range_minutes=n), context).select(F.lit(n).alias("minutes"), *TRADE_COLUMNS), bars)
        for n in lengths
    ]
    return R.walk_forward(materialize(reduce(DataFrame.unionByName, trades), "walk_forward_trades"), lengths)


def execution_cost_report(spark: SparkSession, root: str) -> DataFrame:
    """What each filled order cost against the midpoint quoted when it was requested."""
    return R.execution_costs(*(read_table(spark, root, t) for t in ("intents", "order_status", "quote_ticks")))


def realised_profit_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Realised profit, open quantity and average cost per account and symbol; writes the ledger of single trades."""
    trades = R.order_trades(read_table(spark, root, "intents"), read_table(spark, root, "order_status"))
    return R.realised_profits(materialize(R.trade_ledger(trades), "trade_ledger"))


def trading_hours_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every stock's own trading hours by day in UTC, with the trade ticks inside and outside them."""
    return trading_calendar.trading_hours_audit(read_table(spark, root, "contracts"), read_table(spark, root, "ticks"))
