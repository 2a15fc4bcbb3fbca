"""Trading-day phases of a decision time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwise.functions.times import clock, seconds_of_day


@dataclass(frozen=True)
class Cutoffs:
    """Clock cut-offs of the breakout strategies (exchange time).

    A bar is judged when it closes; entries are allowed from ``first_decision``
    up to (not including) ``entry_end``; from ``square_off`` open positions are
    closed; ``close`` ends the day.
    """

    first_decision: str = "09:25"
    entry_end: str = "15:00"
    square_off: str = "15:15"
    close: str = "15:30"

    def seconds(self, name: str) -> int:
        return clock(getattr(self, name))


DEFAULT_CUTOFFS = Cutoffs()


def session_phase(decision_ts: Column | str, cutoffs: Cutoffs = DEFAULT_CUTOFFS) -> Column:
    """``before_start``, ``entry_allowed``, ``exit_only``, ``square_off`` or ``closed``."""
    t = seconds_of_day(decision_ts)
    return (
        F.when(t < cutoffs.seconds("first_decision"), "before_start")
        .when(t < cutoffs.seconds("entry_end"), "entry_allowed")
        .when(t < cutoffs.seconds("square_off"), "exit_only")
        .when(t < cutoffs.seconds("close"), "square_off")
        .otherwise("closed")
    )
