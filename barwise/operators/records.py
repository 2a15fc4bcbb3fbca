"""Latest-state views over append-only broker logs: positions, order status,
executions, quotes, account values and gateway messages.

Logs arrive late, out of order and redelivered.  Every "latest" here is the
row with the largest ``(ts, seq)`` per key, computed with ``max_by`` in one
grouped aggregate, so redelivered copies (same ``seq``, same values) change
nothing and need no separate de-duplication pass.  Keys are (account, symbol)
or (account, order_id); a busy account spreads over its many symbols and
orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.codes import DELAYED_FIELDS, PRICE_FIELDS, is_delayed_field, is_fatal_code, message_severity, quote_field_name

ORDER = ("ts", "seq")
OPEN_STATUSES = ("PreSubmitted", "Submitted")
DONE_STATUSES = ("Filled", "Cancelled")
ACK_STATUSES = ("Submitted", "Filled")
SUMMARY_TAGS = ("TotalCashValue", "BuyingPower", "AvailableFunds")
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _order_key(order=ORDER) -> Column:
    return F.struct(*[F.col(c) for c in order])


def latest(df: DataFrame, keys: list[str], values: list[str], order=ORDER) -> DataFrame:
    """Values of the row with the largest ``order`` per key."""
    packed = F.struct(*[F.col(c) for c in values])
    return df.groupBy(*keys).agg(F.max_by(packed, _order_key(order)).alias("_v")).select(
        *keys, *[F.col(f"_v.{c}").alias(c) for c in values]
    )


def earliest(df: DataFrame, keys: list[str], values: list[str], order=ORDER) -> DataFrame:
    """Values of the row with the smallest ``order`` per key."""
    packed = F.struct(*[F.col(c) for c in values])
    return df.groupBy(*keys).agg(F.min_by(packed, _order_key(order)).alias("_v")).select(
        *keys, *[F.col(f"_v.{c}").alias(c) for c in values]
    )


def latest_positions(positions: DataFrame) -> DataFrame:
    """Latest signed position, average cost and side (long, short or flat) per (account, symbol)."""
    last = latest(positions, ["account", "symbol"], ["position", "avg_cost", "ts"])
    side = F.when(F.col("position") > 0, "long").when(F.col("position") < 0, "short").otherwise("flat")
    return last.select("account", "symbol", "position", "avg_cost", side.alias("side"), "ts")


def latest_order_status(order_status: DataFrame) -> DataFrame:
    """Current status, fill, price, commission and margins per (account, order_id), values as stored."""
    values = ["symbol", "status", "filled", "remaining", "avg_fill_price", "commission", "init_margin", "maint_margin", "ts"]
    return latest(order_status, ["account", "order_id"], values)


def completed_orders(order_status: DataFrame, api_only: bool = True) -> DataFrame:
    """First Filled or Cancelled callback per (account, order_id): symbol, status, time and day.

    With ``api_only`` the completion must come from an order placed through
    the API.
    """
    done = order_status.filter(F.col("status").isin(*DONE_STATUSES))
    first = earliest(done, ["account", "order_id"], ["symbol", "status", "ts", "is_api"])
    if api_only:
        first = first.filter(F.col("is_api"))
    return first.select("account", "order_id", "symbol", "status", "ts", F.to_date("ts").alias("day"))


def open_orders(order_status: DataFrame) -> DataFrame:
    """Orders whose latest status is still working (PreSubmitted or Submitted), with that latest row's time."""
    last = latest(order_status, ["account", "order_id"], ["symbol", "status", "ts", "seq"])
    return last.filter(F.col("status").isin(*OPEN_STATUSES))


def latest_open_orders(order_status: DataFrame) -> DataFrame:
    """Per (account, symbol), the open order whose latest callback is newest."""
    return latest(open_orders(order_status), ["account", "symbol"], ["order_id"])


def orders_to_cancel(order_status: DataFrame, positions: DataFrame) -> DataFrame:
    """Open orders left on (account, symbol) pairs whose latest position is flat."""
    flat = latest_positions(positions).filter(F.col("position") == 0).select("account", "symbol")
    return open_orders(order_status).join(flat, ["account", "symbol"], "left_semi").select(
        "account", "symbol", "order_id", "status"
    )


def execution_report(executions: DataFrame, contracts: DataFrame) -> DataFrame:
    """One row per distinct execution id, with the instrument of its contract id (null when unknown)."""
    fills = executions.dropDuplicates(["exec_id"])
    instruments = contracts.select("con_id", "symbol", "local_symbol", "sec_type")
    return fills.join(instruments, "con_id", "left").select(
        "exec_id", "account", "order_id", "con_id", "symbol", "local_symbol", "sec_type", "ts", "shares", "last_liquidity"
    )


def executed_shares(executions: DataFrame) -> DataFrame:
    """Sum of shares over distinct execution ids per (account, order_id)."""
    return (
        executions.dropDuplicates(["exec_id"])
        .groupBy("account", "order_id")
        .agg(F.sum("shares").alias("exec_shares"))
    )


def order_acknowledgements(
    intents: DataFrame, order_status: DataFrame, executions: DataFrame, within_seconds: int = 5
) -> DataFrame:
    """Flag each request ``submitted``, ``executed`` and ``placed`` within the wait.

    submitted: any status callback (not only the latest) of the order that
    says Submitted or Filled with ``intent ts <= ts <= intent ts + wait``;
    executed: any execution of that order in the same window; placed: either.
    Both logs are tagged and unioned, so one interval join on
    (account, order_id) serves both, and the flags are combined with
    ``bool_or`` in the join's own partitioning.
    """
    events = order_status.filter(F.col("status").isin(*ACK_STATUSES)).select(
        "account", "order_id", F.col("ts").alias("event_ts"), F.lit(True).alias("is_status")
    ).unionByName(
        executions.select("account", "order_id", F.col("ts").alias("event_ts"), F.lit(False).alias("is_status"))
    )
    req = intents.select("account", "parent_id", "symbol", "ts")
    cond = (
        (req["account"] == events["account"])
        & (req["parent_id"] == events["order_id"])
        & (events["event_ts"] >= req["ts"])
        & (events["event_ts"] <= req["ts"] + F.expr(f"INTERVAL {int(within_seconds)} SECONDS"))
    )
    joined = req.join(events, cond, "left").select(req["account"], "parent_id", "symbol", "event_ts", "is_status")
    flags = joined.groupBy("account", "parent_id", "symbol").agg(
        F.coalesce(F.bool_or(F.col("is_status")), F.lit(False)).alias("submitted"),
        F.coalesce(F.bool_or(F.col("event_ts").isNotNull() & ~F.col("is_status")), F.lit(False)).alias("executed"),
    )
    return flags.withColumn("placed", F.col("submitted") | F.col("executed"))


def quote_snapshot(quote_ticks: DataFrame) -> DataFrame:
    """Latest bid, ask, last, high, low, previous close and delayed price per symbol.

    Each named field takes the price of its newest tick by (ts, seq); the six
    delayed fields share one value.  Ticks without a price and unnamed fields
    are ignored; prices are kept as given, -1 included.
    """
    codes = list(PRICE_FIELDS) + list(DELAYED_FIELDS)
    ticks = quote_ticks.filter(F.col("field").isin(*codes) & F.col("price").isNotNull())
    key = _order_key()
    aggs = [F.max_by("price", F.when(F.col("field") == code, key)).alias(name) for code, name in PRICE_FIELDS.items()]
    aggs.append(F.max_by("price", F.when(F.col("field").isin(*DELAYED_FIELDS), key)).alias("delayed"))
    return ticks.groupBy("symbol").agg(*aggs)


def label_quote_ticks(quote_ticks: DataFrame) -> DataFrame:
    """Every quote tick with its price field name (null for size and unknown fields) and delayed flag."""
    return quote_ticks.withColumn("field_name", quote_field_name("field")).withColumn(
        "is_delayed", is_delayed_field("field")
    )


def parse_number(text: Column | str) -> Column:
    """A decimal number read from text; null for empty text, '-', 'N/A' and other non-numbers."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(NUMBER), F.trim(col).try_cast("double"))


def _snake(tag: str) -> str:
    out = []
    for i, ch in enumerate(tag):
        if ch.isupper() and i > 0:
            out.append("_")
        out.append(ch.lower())
    return "".join(out)


def account_summary(account_values: DataFrame, tags=SUMMARY_TAGS) -> DataFrame:
    """Latest value of each requested tag per (account, currency), as numbers, one column per tag.

    A pivot with a fixed tag list: one aggregate per tag over the rows of the
    requested tags only.
    """
    rows = account_values.filter(F.col("tag").isin(*tags))
    key = _order_key()
    aggs = [F.max_by("value", F.when(F.col("tag") == tag, key)).alias(f"_{i}") for i, tag in enumerate(tags)]
    latest_values = rows.groupBy("account", "currency").agg(*aggs)
    return latest_values.select(
        "account", "currency", *[parse_number(f"_{i}").alias(_snake(tag)) for i, tag in enumerate(tags)]
    )


def classify_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct message ``seq`` with its severity and fatal flag from the code."""
    return messages.dropDuplicates(["seq"]).select(
        "seq", "ts", "req_id", "code", message_severity("code").alias("severity"), is_fatal_code("code").alias("fatal")
    )
