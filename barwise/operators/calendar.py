"""Trading calendars of single instruments, read from the hours their broker reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SESSION = r"^(\d{8}:\d{4})-(\d{8}:\d{4})$"
CLOSED = r"^(\d{8}):CLOSED$"


def trading_days(contracts: DataFrame) -> DataFrame:
    """(con_id, symbol, time_zone, day, hours) for every day that an instrument's ``trading_hours`` name.

    ``hours`` lists the sessions that start on the day as (start, end) in the
    instrument's own time, start included and end not; it is empty for a day named
    closed.  Entries of another form, and those with an impossible date, don't count.
    """
    entries = contracts.select(
        "con_id", "symbol", "time_zone", F.explode(F.split("trading_hours", ";")).alias("entry")
    )
    time = lambda n: F.try_to_timestamp(F.nullif(F.regexp_extract("entry", SESSION, n), F.lit("")), F.lit("yyyyMMdd:HHmm")).cast("timestamp_ntz")
    closed = F.try_to_timestamp(F.nullif(F.regexp_extract("entry", CLOSED, 1), F.lit("")), F.lit("yyyyMMdd"))
    timed = entries.withColumns({"start": time(1), "end": time(2)})
    open_ = F.col("start").isNotNull() & F.col("end").isNotNull()
    timed = timed.withColumn("day", F.when(open_, F.to_date("start")).otherwise(F.to_date(closed)))
    return timed.where("day is not null").groupBy("con_id", "symbol", "time_zone", "day").agg(
        F.array_sort(F.collect_set(F.when(open_, F.struct("start", "end")))).alias("hours")
    )


def in_trading_hours(rows: DataFrame, days: DataFrame, ts: str = "ts") -> DataFrame:
    """Rows whose time lies in a session of their symbol; ``days`` is as from :func:`trading_days`.

    Sessions are matched by symbol and by each day they touch, so one that runs
    past midnight keeps the next day's early rows.  Of instruments that share a
    symbol, any session counts.
    """
    sessions = days.select("symbol", F.inline("hours"))
    touched = F.sequence(F.to_date("start"), F.to_date("end"))
    sessions = sessions.where("start < end").select("symbol", "start", "end", F.explode(touched).alias("on_day")).distinct()
    inside = (
        (rows["symbol"] == sessions["symbol"]) & (F.to_date(rows[ts]) == sessions["on_day"])
        & (rows[ts] >= sessions["start"]) & (rows[ts] < sessions["end"])
    )
    return rows.join(sessions, inside, "left_semi")


def trading_hours_audit(contracts: DataFrame, ticks: DataFrame, sec_type: str = "STK") -> DataFrame:
    """Hours of every instrument and listed day in UTC, with the ticks inside and outside its sessions.

    Session times are whole minutes, so ticks are first counted by symbol and
    minute; copies of a tick (same ``seq``) count once.
    """
    days = trading_days(contracts.where(F.col("sec_type") == sec_type))
    to_utc = lambda c: F.convert_timezone(F.col("time_zone"), F.lit("UTC"), c)
    # a zone's offset may change between two starts, so the earliest is looked for in UTC
    utc = F.transform("hours", lambda h: F.struct(to_utc(h["start"]).alias("start"), to_utc(h["end"]).alias("end")))
    calendar = days.withColumn("utc", utc).select(
        "con_id", "day", "symbol", F.array_min("utc.start").alias("open_utc"), F.array_max("utc.end").alias("close_utc")
    )
    minutes = ticks.groupBy("symbol", F.date_trunc("minute", "ts").cast("timestamp_ntz").alias("minute")).agg(
        F.count_distinct("seq").alias("ticks")
    )
    sessions = days.groupBy("con_id", "symbol").agg(F.flatten(F.collect_list("hours")).alias("hours"))
    met = minutes.join(sessions, "symbol")
    covering = F.filter("hours", lambda h: (h["start"] <= F.col("minute")) & (F.col("minute") < h["end"]))
    started = F.array_distinct(F.transform(covering, lambda h: F.to_date(h["start"])))
    met = met.select("con_id", "minute", "ticks", started.alias("started"))
    outside = F.size("started") == 0
    counts = met.select(
        "con_id", "ticks", outside.alias("outside"),
        F.explode(F.when(outside, F.array(F.to_date("minute"))).otherwise(F.col("started"))).alias("day"),
    ).groupBy("con_id", "day").agg(
        F.sum(F.when(~F.col("outside"), F.col("ticks"))).alias("ticks_inside"),
        F.sum(F.when(F.col("outside"), F.col("ticks"))).alias("ticks_outside"),
    )
    none = F.lit(0).cast("bigint")
    return calendar.join(counts, ["con_id", "day"], "left").select(
        "con_id", "day", "symbol", "open_utc", "close_utc",
        F.coalesce("ticks_inside", none).alias("ticks_inside"), F.coalesce("ticks_outside", none).alias("ticks_outside"),
    )
