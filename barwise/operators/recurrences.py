"""Step functions of the sequential indicators.

Exponential averages, ATR and SuperTrend depend on their whole path, so they
are evaluated in order, one symbol at a time.  A symbol's rows come in batches,
and each class keeps what the next batch needs.  Batch jobs and streaming state
share them.

Conventions (rows numbered from 0 within a symbol, ``n`` the period):

* mean-seeded averages are 0 before row ``n - 1``; row ``n - 1`` holds the
  mean of the first ``n`` values; later rows ``(1 - a) * prev + a * x``;
* true range of row 0 is ``high - low`` and is part of the ATR seed;
* SuperTrend bands and line are 0 before row ``n``; the direction is null
  while the line is not positive.
* rows with a missing input are skipped: they get null and do not advance
  the state.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


class SeededAverage:
    """Mean-seeded exponential average over values that come in several batches (NaN is skipped)."""

    def __init__(self, period: int, alpha: float):
        self.period = period
        self.alpha = alpha
        self.count = 0
        self.total = 0.0
        self.last = 0.0

    def __call__(self, values: np.ndarray) -> np.ndarray:
        known = ~np.isnan(values)
        found = values[known]
        out = np.zeros(len(found))
        seed = min(len(found), max(0, self.period - self.count))
        if seed:
            self.total = sum(found[:seed].tolist(), self.total)
            if self.count + seed == self.period:
                self.last = out[seed - 1] = self.total / self.period
        if seed < len(found):
            chain = pd.Series(np.append(self.last, found[seed:])).ewm(alpha=self.alpha, adjust=False).mean().to_numpy()
            out[seed:] = chain[1:]
            self.last = chain[-1]
        self.count += len(found)
        averages = np.full(len(values), np.nan)
        averages[known] = out
        return averages


def ema_alpha(period: int) -> float:
    return 2 / (period + 1)


def wilder_alpha(period: int) -> float:
    return 1 / period


class TrendState:
    """State of ATR plus SuperTrend for one series after some number of bars."""

    __slots__ = ("count", "tr_sum", "atr", "prev_close", "upper", "lower", "line")

    def __init__(self, count=0, tr_sum=0.0, atr=0.0, prev_close=None, upper=0.0, lower=0.0, line=0.0):
        self.count = count
        self.tr_sum = tr_sum
        self.atr = atr
        self.prev_close = prev_close
        self.upper = upper
        self.lower = lower
        self.line = line


class Path:
    """A SuperTrend after each of several bars, as arrays named like the slots of :class:`TrendState`."""

    def __init__(self, **columns: np.ndarray):
        self.__dict__.update(columns)

    def state(self, at: int) -> TrendState:
        values = {c: getattr(self, c)[at].item() for c in TrendState.__slots__}
        return TrendState(**values | {"prev_close": None if values["prev_close"] != values["prev_close"] else values["prev_close"]})


def true_ranges(high: np.ndarray, low: np.ndarray, before: np.ndarray) -> np.ndarray:
    """True range of each bar; a close before it that is NaN doesn't count."""
    return np.fmax(high - low, np.fmax(np.abs(high - before), np.abs(low - before)))


def trend_path(state: TrendState, high: np.ndarray, low: np.ndarray, close: np.ndarray, period: int, multiplier: float) -> Path:
    """The SuperTrend after each of the bars, from ``state`` on; the first row is ``state`` itself.

    Whatever doesn't depend on the path is worked out for all bars at once, so
    the loop only carries the average and the two bands.
    """
    closes = np.append(np.nan if state.prev_close is None else state.prev_close, close)
    ranges = true_ranges(high, low, closes[:-1])
    seeding = max(0, min(len(close), period - state.count))
    total = np.cumsum(np.append(state.tr_sum, ranges[:seeding]))
    total = np.append(total, np.full(len(close) - seeding, total[-1]))
    out = np.zeros((4, len(close) + 1))
    out[:, 0] = average, upper, lower, line = state.atr, state.upper, state.lower, state.line
    if seeding and state.count + seeding == period:
        out[0, seeding] = average = float(total[seeding]) / period
        upper = lower = line = 0.0
    alpha, found = 1 / period, []
    bars = zip(ranges[seeding:].tolist(), ((high + low) / 2)[seeding:].tolist(), closes[seeding:].tolist(), close[seeding:].tolist())
    for tr, mid, before, now in bars:
        average = (1 - alpha) * average + alpha * tr
        reach = multiplier * average
        old_upper, old_lower = upper, lower
        if mid + reach < upper or before > upper:
            upper = mid + reach
        if mid - reach > lower or before < lower:
            lower = mid - reach
        if line == old_upper:
            line = upper if now <= upper else lower
        elif line == old_lower:
            line = lower if now >= lower else upper
        else:
            line = 0.0
        found.append((average, upper, lower, line))
    if found:
        out[:, seeding + 1 :] = np.array(found).T
    count = state.count + np.arange(len(close) + 1)
    return Path(count=count, tr_sum=total, atr=out[0], prev_close=closes, upper=out[1], lower=out[2], line=out[3])


def trend_steps(before: Path, at: np.ndarray, high: np.ndarray, low: np.ndarray, close: np.ndarray, period: int, multiplier: float) -> tuple[np.ndarray, np.ndarray]:
    """(atr, line) of single steps from the states ``at`` of a path, all at once."""
    count, total, average, closed, old_upper, old_lower, line = (getattr(before, c)[at] for c in TrendState.__slots__)
    tr = true_ranges(high, low, closed)
    later = (1 - 1 / period) * average + 1 / period * tr
    average = np.where(count >= period, later, np.where(count == period - 1, (total + tr) / period, 0.0))
    mid, reach = (high + low) / 2, multiplier * average
    upper = np.where((mid + reach < old_upper) | (closed > old_upper), mid + reach, old_upper)
    lower = np.where((mid - reach > old_lower) | (closed < old_lower), mid - reach, old_lower)
    from_upper, from_lower = np.where(close <= upper, upper, lower), np.where(close >= lower, lower, upper)
    line = np.where(line == old_upper, from_upper, np.where(line == old_lower, from_lower, 0.0))
    return average, np.where(count >= period, line, 0.0)


def directions(line: np.ndarray, close: np.ndarray) -> np.ndarray:
    """``down`` below the line, else ``up``; None while the line isn't positive."""
    return np.where(line > 0, np.where(close < line, "down", "up").astype(object), None)


class SuperTrend:
    """ATR bands, SuperTrend line and direction over bars that come in several batches."""

    def __init__(self, period: int, multiplier: float):
        self.period = period
        self.multiplier = multiplier
        self.state = TrendState()

    def __call__(self, high: np.ndarray, low: np.ndarray, close: np.ndarray) -> dict[str, np.ndarray]:
        known = ~np.isnan(high + low + close)
        bars = [values[known] for values in (high, low, close)]
        path = trend_path(self.state, *bars, self.period, self.multiplier)
        found = dict(tr=true_ranges(*bars[:2], path.prev_close[:-1]), atr=path.atr[1:], upper=path.upper[1:], lower=path.lower[1:], st=path.line[1:])
        self.state = path.state(-1)
        numbers = {name: np.full(len(close), np.nan) for name in found}
        for name, values in found.items():
            numbers[name][known] = values
        direction = np.full(len(close), None, object)
        direction[known] = directions(found["st"], bars[2])
        return numbers | {"direction": direction}


class ProvisionalTrends:
    """SuperTrend of a resampled series as known at each base bar, over bars that come in several batches.

    Each base bar updates the running high and low of its bucket; the value at that
    bar is one step from the state after the previous bucket, using the running high,
    the running low and the bar's close.  Only whole buckets follow one another, so
    all steps inside them are taken at once.
    """

    def __init__(self, period: int, multiplier: float):
        self.period = period
        self.multiplier = multiplier
        self.state = TrendState()  # before the open bucket
        self.open = np.zeros((4, 0))  # its number, high, low and latest close

    def __call__(self, bucket: np.ndarray, high: np.ndarray, low: np.ndarray, close: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Line, direction and ATR as known at each bar."""
        carried = self.open.shape[1]
        bars = np.concatenate([self.open, np.stack([bucket, high, low, close])], axis=1)
        new = np.diff(bars[0], prepend=np.nan) != 0
        number = np.cumsum(new) - 1
        top = pd.Series(bars[1]).groupby(number).cummax().to_numpy()
        bottom = pd.Series(bars[2]).groupby(number).cummin().to_numpy()
        last = np.append(np.flatnonzero(new)[1:], len(number)) - 1
        path = trend_path(self.state, top[last], bottom[last], bars[3][last], self.period, self.multiplier)
        steps = trend_steps(path, number, top, bottom, bars[3], self.period, self.multiplier)
        average, line = (values[carried:] for values in steps)
        self.state = path.state(-2)
        self.open = np.array([[bars[0][-1]], [top[-1]], [bottom[-1]], [bars[3][-1]]])
        return line, directions(line, close), average

    def save(self) -> list[float]:
        """All that later bars need, as numbers."""
        values = [getattr(self.state, c) for c in TrendState.__slots__]
        return [float("nan") if v is None else float(v) for v in values] + self.open.ravel().tolist()

    def load(self, saved: list[float]) -> None:
        """Goes on from what :meth:`save` gave."""
        count, total, average, close, *bands = saved[: len(TrendState.__slots__)]
        self.state = TrendState(int(count), total, average, None if close != close else close, *bands)
        self.open = np.array(saved[len(TrendState.__slots__) :]).reshape(4, -1)


class AverageTrueRange:
    """True range and its Wilder average over bars that come in several batches; a given true range is kept."""

    def __init__(self, period: int):
        self.average = SeededAverage(period, wilder_alpha(period))
        self.close = np.nan

    def __call__(self, high: np.ndarray, low: np.ndarray, close: np.ndarray, given: np.ndarray | None = None) -> dict[str, np.ndarray]:
        known = ~np.isnan(high + low + close)
        tr = np.full(len(close), np.nan)
        if known.any():
            before = np.append(self.close, close[known])
            self.close, before = before[-1], before[:-1]
            tr[known] = true_ranges(high[known], low[known], before) if given is None else given[known]
        return {"tr": tr, "atr": self.average(tr)}
