"""SuperTrend against the rules applied to one bar after another in plain Python."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from barwise.operators import recurrences as R
from barwise.operators.trend import provisional_trends


def supertrend(bars: list[tuple[float, float, float]], period: int = 14, multiplier: float = 2.0) -> list[tuple]:
    """(tr, atr, upper, lower, line, direction) of every (high, low, close)."""
    out, ranges = [], []
    for i, (high, low, close) in enumerate(bars):
        before = bars[i - 1][2] if i else None
        ranges.append(high - low if before is None else max(high - low, abs(high - before), abs(low - before)))
        atr = upper = lower = line = 0.0
        if i == period - 1:
            atr = sum(ranges) / period
        if i >= period:
            _, last_atr, last_upper, last_lower, last_line, _ = out[-1]
            atr = (1 - 1 / period) * last_atr + 1 / period * ranges[-1]
            middle = (high + low) / 2
            upper, lower = middle + multiplier * atr, middle - multiplier * atr
            if not (upper < last_upper or before > last_upper):
                upper = last_upper
            if not (lower > last_lower or before < last_lower):
                lower = last_lower
            if last_line == last_upper:
                line = upper if close <= upper else lower
            elif last_line == last_lower:
                line = lower if close >= lower else upper
        out.append((ranges[-1], atr, upper, lower, line, None if line <= 0 else "down" if close < line else "up"))
    return out


@pytest.fixture(scope="module")
def bars() -> pd.DataFrame:
    """Made-up five-minute bars with gaps in time."""
    random = np.random.default_rng(7)
    low = 100 + np.cumsum(random.normal(size=500))
    times = pd.date_range("2024-01-15 09:15", periods=700, freq="5min")[np.sort(random.choice(700, 500, replace=False))]
    return pd.DataFrame({"ts": times, "high": low + random.random(500), "low": low, "close": low + random.random(500) / 2})


def test_supertrend_equals_the_plain_rules(bars):
    found = R.SuperTrend(14, 2.0)(*(bars[c].to_numpy() for c in ("high", "low", "close")))
    expected = supertrend(list(bars[["high", "low", "close"]].itertuples(index=False, name=None)))
    for name, column in zip(("tr", "atr", "upper", "lower", "st"), list(zip(*expected))):
        assert found[name] == pytest.approx(column)
    assert found["direction"].tolist() == [r[-1] for r in expected]


def test_provisional_trends_know_only_what_has_happened(bars):
    """Each value is that of the series resampled from the bars so far."""
    found = provisional_trends((5, 15, 30), 14, 2.0)(bars)
    for minutes in (5, 15, 30):
        for n in range(1, len(bars) + 1, 7):
            bucket = bars["ts"][:n].dt.floor(f"{minutes}min")
            so_far = bars[:n].groupby(bucket).agg({"high": "max", "low": "min", "close": "last"})
            last = supertrend(list(so_far.itertuples(index=False, name=None)))[-1]
            assert found[f"st_{minutes}"][n - 1] == pytest.approx(last[4])
            assert found[f"trend_{minutes}"][n - 1] == last[5]
