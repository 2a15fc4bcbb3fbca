"""Breakouts under the trend rules from a stream of plain bars, on prices made up for the test."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from barwise.operators.trend import multi_timeframe_trend
from barwise.session import run_dir
from barwise.streaming import stateful

DAYS = (date(2024, 1, 1), date(2024, 1, 2), date(2024, 1, 3))


def _bars(spark):
    rows = []
    for k, symbol in enumerate(("A", "B")):
        for d, day in enumerate(DAYS):
            for i in range(75):
                close = 100 + 10 * math.sin((i + 75 * d) / 14 + k)
                rows.append((symbol, datetime(day.year, day.month, day.day, 9, 15) + timedelta(minutes=5 * i), day, close + 0.2, close - 0.2, close))
    return spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, session date, high double, low double, close double")


def test_plain_bars_give_the_signals_of_bars_with_trends(spark):
    work = run_dir(spark, "test-trend-stream")
    bars = _bars(spark)
    context = bars.select("symbol", "session").distinct().withColumns({"prior_close": F.lit(100.0), "prior_atr": F.lit(40.0)})
    trends = multi_timeframe_trend(bars, period=2).select(*bars.columns, "trend_5", "trend_15", "trend_30")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    found = {}
    for name, rows in {"plain": bars, "given": trends}.items():
        end = rows.filter("symbol = 'A'").orderBy(F.desc("ts")).limit(1)
        end = end.withColumns({"symbol": F.lit("~end"), "ts": F.col("ts") + F.expr("INTERVAL 1 DAY")})
        noon = F.col("ts") < F.lit(datetime(2024, 1, 2, 12)).cast("timestamp_ntz")
        for part in (rows.filter(noon), rows.filter(~noon).unionByName(end)):  # the second run goes on from the first one's state
            part.write.mode("append").parquet(f"{work}/{name}")
            stream = spark.readStream.schema(rows.schema).parquet(f"{work}/{name}")
            spark.conf.set("spark.sql.shuffle.partitions", "50")
            try:
                query = stateful.stream_orb_signals(
                    stream, context, f"{work}/{name}-signals", f"{work}/{name}-checkpoint", rules="trend", period=2, trigger={"availableNow": True}
                )
                assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
            finally:
                spark.conf.set("spark.sql.shuffle.partitions", usual)
            query.awaitTermination()
            # a store for each core, not for each partition of the session's shuffles
            assert query.lastProgress.stateOperators[0].numShufflePartitions == max(8, spark.sparkContext.defaultParallelism)
        found[name] = sorted(map(str, spark.read.parquet(f"{work}/{name}-signals").collect()))
    assert found["plain"] == found["given"]
    assert any("event='entry'" in e for e in found["plain"]) and any("reason='reversal'" in e for e in found["plain"])
