"""barwise: market-data analytics on Spark.

Turns raw broker records (history replies, ticks, quote callbacks, order and
account logs, stored listing pages) into clean bar series, indicators,
opening-range-breakout signals, order tables and reconciled order state, for
all instruments and sessions at once.  Every operator is a DataFrame ->
DataFrame function, so they compose with ``DataFrame.transform``.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "jobs"]
