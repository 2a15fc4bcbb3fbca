"""Plan shapes of the jobs: no all-pairs joins, filters at the scan, JVM-only where expressions suffice."""

import inspect

import pytest

from barwise.jobs import bars, signals
from barwise.operators import bars as B
from barwise.plans import inspect as P
from barwise.sources.tables import read_table
from tests.helpers import data_root
# Jobs whose results need an ordered per-symbol recurrence in Python.
RECURRENCES = {
    "ema", "wilder_average", "atr", "supertrend", "prior_day_context", "session_true_range", "atr_consumed_gate",
    "multi_timeframe_trend", "orb_entries", "plain_signals", "trend_signals", "orb_trend_entries", "orb_trend_exits", "orb_trend_exits_with_positions",
}
BAR_JOBS = {"drop_zero_volume", "closed_bars", "session_bars", "bar_history", "resample_bars", "latest_bars", "daily_bars",
            "sma", "rolling_stddev", "true_range", "opening_range", "orb_breakouts", "orb_exits", "label_session_phase"}


def test_breakouts_shuffle_once_after_dedup(spark):
    df = signals.orb_breakouts(spark, data_root("sf0.001"))
    assert P.shuffles(df) <= 2


def test_latest_bars_limit_per_symbol_before_shuffle(spark):
    df = bars.latest_bars(spark, data_root("sf0.001"))
    assert "WindowGroupLimit" in P.physical_plan(df)


@pytest.mark.parametrize("job", [bars.bar_quality_report, bars.midpoint_bars])
def test_reads_its_table_once(spark, job):
    assert P.physical_plan(job(spark, data_root("sf0.001"))).count("FileScan parquet") == 1


def test_quality_report_takes_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(B, "REPORT_ROWS", 100, raising=False)
    records = spark.range(2050).selectExpr(
        "'AAA' as symbol", "'5 mins' as bar_size", "timestamp_ntz'2024-01-25 16:00:00' as fetched_at", "string(id) as date",
        "1D as open", "1D as high", "1D as low", "1D as close", "id as volume",
    )
    assert P.physical_plan(B.bar_quality_report(records)).count(", 21), REPARTITION_BY_NUM") == 2


def test_quality_report_shuffles_bars_once(spark):
    """The second time only counts are dealt to other tasks."""
    plan = P.physical_plan(B.bar_quality_report(read_table(spark, data_root("sf0.001"), "bar_records"))).splitlines()
    below = [plan[i + 1] for i, line in enumerate(plan) if "REPARTITION_BY_NUM" in line]
    assert ["HashAggregate" in line for line in below] == [True, False]
