"""Order tables built from order requests (intents) and positions.

Nothing is sent anywhere: each function turns requests into order legs.  A
multi-leg order is built as an array of leg structs per request and
``inline``d, which is a per-row generator with no shuffle.  Leg ids are the
request's ``parent_id`` and the next two integers; children take the opposite
side, the full quantity and the parent's id, and only the last leg has
``transmit`` set, so the group is released as a whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEG_COLUMNS = (
    "account", "order_id", "parent_id", "symbol", "action", "order_type", "quantity",
    "limit_price", "aux_price", "transmit",
)
SCALE_COLUMNS = ("scale_first_size", "scale_next_size", "scale_increment", "trigger_price", "adjusted_stop_price")
LEG_TYPES = {
    "account": "string", "order_id": "bigint", "parent_id": "bigint", "symbol": "string", "action": "string",
    "order_type": "string", "quantity": "double", "limit_price": "double", "aux_price": "double",
    "transmit": "boolean", "scale_first_size": "int", "scale_next_size": "int", "scale_increment": "double",
    "trigger_price": "double", "adjusted_stop_price": "double",
}


def opposite(action: Column | str) -> Column:
    """BUY <-> SELL."""
    col = F.col(action) if isinstance(action, str) else action
    return F.when(col == "BUY", "SELL").when(col == "SELL", "BUY")


def _leg(offset: int, is_child: bool, order_type: str, limit: Column | None, aux: Column | None,
         transmit: bool, scale: dict | None = None) -> Column:
    def null(name):
        return F.lit(None).cast(LEG_TYPES[name])

    fields = {
        "account": F.col("account"),
        "order_id": F.col("parent_id") + F.lit(offset),
        "parent_id": F.col("parent_id") if is_child else null("parent_id"),
        "symbol": F.col("symbol"),
        "action": opposite("action") if is_child else F.col("action"),
        "order_type": F.lit(order_type),
        "quantity": F.col("quantity"),
        "limit_price": limit if limit is not None else null("limit_price"),
        "aux_price": aux if aux is not None else null("aux_price"),
        "transmit": F.lit(transmit),
    }
    for name in SCALE_COLUMNS:
        value = (scale or {}).get(name)
        fields[name] = value.cast(LEG_TYPES[name]) if value is not None else null(name)
    return F.struct(*[v.cast(LEG_TYPES[k]).alias(k) for k, v in fields.items()])


def _explode(requests: DataFrame, legs: list[Column], columns=LEG_COLUMNS) -> DataFrame:
    return requests.select(F.inline(F.array(*legs))).select(*columns)


def single_orders(intents: DataFrame) -> DataFrame:
    """One market order (no limit price) or limit order per request without a stop."""
    requests = intents.filter(F.col("stop_price").isNull())
    order_type = F.when(F.col("limit_price").isNull(), "MKT").otherwise("LMT")
    return requests.select(
        "account",
        F.col("parent_id").alias("order_id"),
        F.lit(None).cast("bigint").alias("parent_id"),
        "symbol",
        "action",
        order_type.alias("order_type"),
        "quantity",
        "limit_price",
        F.lit(None).cast("double").alias("aux_price"),
        F.lit(True).alias("transmit"),
    )


def orders_with_stop(intents: DataFrame) -> DataFrame:
    """Market parent plus an opposite stop at ``stop_price`` for requests with a stop and no target."""
    requests = intents.filter(F.col("stop_price").isNotNull() & F.col("target1").isNull())
    return _explode(
        requests,
        [
            _leg(0, False, "MKT", None, None, False),
            _leg(1, True, "STP", None, F.col("stop_price"), True),
        ],
    )


def bracket_orders(intents: DataFrame) -> DataFrame:
    """Limit parent, opposite take-profit limit at ``target1`` and opposite stop, for one-target requests."""
    requests = intents.filter(F.col("target1").isNotNull() & F.col("target2").isNull())
    return _explode(
        requests,
        [
            _leg(0, False, "LMT", F.col("limit_price"), None, False),
            _leg(1, True, "LMT", F.col("target1"), None, False),
            _leg(2, True, "STP", None, F.col("stop_price"), True),
        ],
    )


def scale_bracket_orders(intents: DataFrame, first_size: int = 40, next_size: int = 60) -> DataFrame:
    """Bracket whose take-profit scales out over two levels and whose stop can be adjusted.

    The take-profit leg carries the first and next scale sizes (fixed, not
    derived from quantity) and the signed increment ``target2 - target1``;
    the stop carries the trigger and adjusted stop prices.
    """
    requests = intents.filter(F.col("target2").isNotNull())
    scale_leg = {
        "scale_first_size": F.lit(int(first_size)),
        "scale_next_size": F.lit(int(next_size)),
        "scale_increment": F.col("target2") - F.col("target1"),
    }
    stop_leg = {"trigger_price": F.col("trigger_price"), "adjusted_stop_price": F.col("adjusted_stop_price")}
    return _explode(
        requests,
        [
            _leg(0, False, "LMT", F.col("limit_price"), None, False),
            _leg(1, True, "LMT", F.col("target1"), None, False, scale_leg),
            _leg(2, True, "STP", None, F.col("stop_price"), True, stop_leg),
        ],
        LEG_COLUMNS + SCALE_COLUMNS,
    )


def order_shape() -> Column:
    """The one shape a request is sent in: the richest for which it gives the prices."""
    return (
        F.when(F.col("target2").isNotNull(), "scale")
        .when(F.col("target1").isNotNull(), "bracket")
        .when(F.col("stop_price").isNotNull(), "stop")
        .otherwise("single")
    )


def order_legs(intents: DataFrame) -> DataFrame:
    """Every request turned into the legs of its shape (:func:`order_shape`), so no order id repeats."""
    shapes = {
        "single": single_orders, "stop": orders_with_stop, "bracket": bracket_orders, "scale": scale_bracket_orders,
    }
    parts = [build(intents.filter(order_shape() == shape)) for shape, build in shapes.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(*LEG_COLUMNS, *SCALE_COLUMNS)


def flatten_orders(latest_positions: DataFrame, exits: DataFrame | None = None) -> DataFrame:
    """Opposite market order for every non-flat latest position, for its whole-unit size.

    With ``exits`` (rows carrying ``symbol``, and ``account`` when known),
    only positions being exited are flattened, through a semi-join that never
    multiplies positions.
    """
    open_pos = latest_positions.filter(F.col("position") != 0)
    if exits is not None:
        keys = [c for c in ("account", "symbol") if c in exits.columns]
        open_pos = open_pos.join(exits.select(*keys).distinct(), keys, "left_semi")
    return open_pos.select(
        "account",
        "symbol",
        "position",
        F.when(F.col("position") > 0, "SELL").otherwise("BUY").alias("action"),
        F.lit("MKT").alias("order_type"),
        F.floor(F.abs(F.col("position"))).cast("double").alias("quantity"),
    )
