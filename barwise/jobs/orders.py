"""Order, position, quote and account jobs over the stored broker logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.operators import orders as O
from barwise.operators import records as R
from barwise.sources.tables import read_table


def single_orders(spark: SparkSession, root: str) -> DataFrame:
    """One market or limit order per plain order request."""
    return O.single_orders(read_table(spark, root, "intents"))


def orders_with_stop(spark: SparkSession, root: str) -> DataFrame:
    """Market parent plus opposite stop per request with a stop and no target."""
    return O.orders_with_stop(read_table(spark, root, "intents"))


def bracket_orders(spark: SparkSession, root: str) -> DataFrame:
    """Limit parent, opposite take-profit and opposite stop per one-target request."""
    return O.bracket_orders(read_table(spark, root, "intents"))


def scale_bracket_orders(spark: SparkSession, root: str) -> DataFrame:
    """Scale-out bracket per two-target request."""
    return O.scale_bracket_orders(read_table(spark, root, "intents"))


def flatten_orders(spark: SparkSession, root: str) -> DataFrame:
    """Opposite market order for every account-symbol whose latest position is not flat."""
    return O.flatten_orders(R.latest_positions(read_table(spark, root, "positions")))


def latest_positions(spark: SparkSession, root: str) -> DataFrame:
    """Latest signed position, average cost and side per account and symbol."""
    return R.latest_positions(read_table(spark, root, "positions"))


def latest_order_status(spark: SparkSession, root: str) -> DataFrame:
    """Current status, fill, price, commission and margins of every reported order."""
    return R.latest_order_status(read_table(spark, root, "order_status"))


def completed_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders completed through the API: symbol, final status, time and day."""
    return R.completed_orders(read_table(spark, root, "order_status"))


def latest_open_orders(spark: SparkSession, root: str) -> DataFrame:
    """Last reported open order id per account and symbol."""
    return R.latest_open_orders(read_table(spark, root, "order_status"))


def orders_to_cancel(spark: SparkSession, root: str) -> DataFrame:
    """Open orders left on account-symbols whose latest position is flat."""
    return R.orders_to_cancel(read_table(spark, root, "order_status"), read_table(spark, root, "positions"))


def execution_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per fill with its instrument."""
    return R.execution_report(read_table(spark, root, "executions"), read_table(spark, root, "contracts"))


def order_acknowledgements(spark: SparkSession, root: str) -> DataFrame:
    """Each order request flagged submitted, executed and placed within five seconds."""
    flags = R.order_acknowledgements(
        read_table(spark, root, "intents"), read_table(spark, root, "order_status"), read_table(spark, root, "executions")
    )
    return flags.select("account", "parent_id", "submitted", "executed", "placed")


def quote_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Latest bid, ask, last, high, low, previous close and delayed price per symbol."""
    return R.quote_snapshot(read_table(spark, root, "quote_ticks"))


def label_quote_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Every quote tick with its field name and delayed flag."""
    return R.label_quote_ticks(read_table(spark, root, "quote_ticks"))


def account_summary(spark: SparkSession, root: str) -> DataFrame:
    """Latest TotalCashValue, BuyingPower and AvailableFunds per account and currency."""
    return R.account_summary(read_table(spark, root, "account_values"))


def classify_messages(spark: SparkSession, root: str) -> DataFrame:
    """Severity and fatal flag of every gateway message."""
    return R.classify_messages(read_table(spark, root, "messages"))
