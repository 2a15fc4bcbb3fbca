"""Stateful streams: trend updates per closed bar and the breakout state machine.

Both keep state per symbol with ``transformWithState``.  Bars may arrive out of
order within the allowed lateness: they are appended to a list in state, and a
timer applies them in time order once the watermark has passed them.  A bar is
thus written to state once and removed once, whatever else the symbol has.  The
list has one entry for each group of bars that came together, with an array for
each column, as every entry costs a call between Python and the state store.  The
functions are the ones the batch operators use, so a finished stream equals the
batch result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from barwise.functions.phases import DEFAULT_CUTOFFS, Cutoffs
from barwise.functions.prices import tick_decimals
from barwise.functions.times import bar_seconds, clock
from barwise.operators import recurrences as R
from barwise.session import ROCKSDB, stream_settings

TREND_MINUTES = (5, 15, 30)


def start_stateful(rows: DataFrame, sink: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Starts a stream with typed state into a Parquet file sink.

    Typed state needs the RocksDB state store.
    """
    writer = rows.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    with stream_settings(rows.sparkSession, **ROCKSDB):
        return writer.outputMode("append").start()


class BarsInOrder(StatefulProcessor):
    """Applies each key's bars in time order, once the watermark has passed them.

    Subclasses name the columns that wait (``waiting_schema``, beginning with
    ``ms long``), the state between bars (``state_schema``), and give ``apply``, which
    takes the state, or None, and the next bars, and returns the state after them and
    the output rows.
    """

    waiting_schema: str
    state_schema: str

    def apply(self, key: tuple, state: tuple | None, bars: pd.DataFrame) -> tuple[tuple, pd.DataFrame]:
        raise NotImplementedError

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.columns = [field.split()[0] for field in self.waiting_schema.split(", ")]
        self.seen = handle.getValueState("seen", f"last long, {self.state_schema}")
        arrays = ", ".join("{} array<{}>".format(*field.split()) for field in self.waiting_schema.split(", "))
        self.waiting = handle.getListState("waiting", arrays)

    def entry(self, bars: pd.DataFrame) -> tuple:
        """Bars as one entry of the waiting list: the values of each column."""
        return tuple(bars[c].astype(object).where(bars[c].notna(), None).tolist() for c in self.columns)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        first = None
        for pdf in rows:
            self.waiting.appendValue(self.entry(pdf))
            first = int(pdf["ms"].min()) if first is None else min(first, int(pdf["ms"].min()))
        if first is not None:
            self.handle.registerTimer(first)
        return iter([])

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs()
        entries = list(self.waiting.get()) if self.waiting.exists() else []
        bars = pd.DataFrame({c: list(chain.from_iterable(e[i] for e in entries)) for i, c in enumerate(self.columns)})
        rest = bars[bars["ms"] > watermark]
        last, *state = self.seen.get() or (None,)
        # the first copy of a bar counts; those not after the last one applied are copies, or came too late
        due = bars[(bars["ms"] <= watermark) & (bars["ms"] > (-1 if last is None else last))]
        due = due.drop_duplicates("ms").sort_values("ms", ignore_index=True)
        if len(rest):
            self.waiting.put([self.entry(rest)])
            self.handle.registerTimer(max(int(rest["ms"].min()), watermark + 1))
        else:
            self.waiting.clear()
        if len(due):
            state, out = self.apply(key, tuple(state) or None, due)
            self.seen.update((int(due["ms"].iloc[-1]), *state))
            if len(out):
                yield out

    def close(self) -> None:
        pass


def _timed(bars: DataFrame, lateness: str) -> DataFrame:
    timed = bars.withColumn("event_time", F.col("ts").cast("timestamp")).withWatermark("event_time", lateness)
    return timed.withColumn("ms", F.unix_millis("event_time")).withColumn("session", F.col("session").cast("string"))


# --- trends -------------------------------------------------------------------

TREND_OUTPUT = (
    "symbol string, ts timestamp_ntz, session date, high double, low double, close double, atr double, "
    + ", ".join(f"st_{m} double, trend_{m} string" for m in TREND_MINUTES)
)


class Trends(BarsInOrder):
    """ATR and provisional trends of one symbol."""

    waiting_schema = "ms long, session string, high double, low double, close double"
    state_schema = "trackers array<array<double>>"

    def __init__(self, period: int, multiplier: float):
        self.period = period
        self.multiplier = multiplier

    def apply(self, key: tuple, state: tuple | None, bars: pd.DataFrame) -> tuple[tuple, pd.DataFrame]:
        prices = [bars[c].to_numpy(dtype="float64") for c in ("high", "low", "close")]
        out = pd.DataFrame({
            "symbol": key[0], "ts": pd.to_datetime(bars["ms"], unit="ms"), "session": pd.to_datetime(bars["session"]).dt.date,
            **dict(zip(("high", "low", "close"), prices)), "atr": 0.0,
        })
        saved = []
        for i, m in enumerate(TREND_MINUTES):
            tracker = R.ProvisionalTrends(self.period, self.multiplier)
            if state:
                tracker.load(state[0][i])
            out[f"st_{m}"], out[f"trend_{m}"], average = tracker(bars["ms"].to_numpy(dtype="int64") // (m * 60_000), *prices)
            if i == 0:
                out["atr"] = average
            saved.append(tracker.save())
        return (saved,), out


def stream_trends(
    bars: DataFrame,
    sink: str,
    checkpoint: str,
    period: int = 14,
    multiplier: float = 2.0,
    lateness: str = "1 hour",
    trigger: dict | None = None,
) -> StreamingQuery:
    """ATR and provisional SuperTrend on 5-, 15- and 30-minute timeframes, updated per closed bar.

    ``bars`` is a stream of clean bars (symbol, ts, session, high, low,
    close).  Output rows, one per bar once applied, go to a Parquet file sink.
    """
    src = _timed(bars.select("symbol", "ts", "session", "high", "low", "close"), lateness)
    out = src.groupBy("symbol").transformWithStateInPandas(Trends(period, multiplier), TREND_OUTPUT, "Append", "EventTime")
    return start_stateful(out, sink, checkpoint, trigger)


# --- breakout signals ---------------------------------------------------------

SIGNAL_OUTPUT = (
    "symbol string, session date, event string, ts timestamp_ntz, side string, price double, "
    "stop double, quantity bigint, reason string"
)


def _round_tick(x: float, tick: float) -> float:
    return round(round(x / tick) * tick, tick_decimals(tick))


class Breakouts(BarsInOrder):
    """Waiting, in position or done: one symbol's session, which the first bar of the next one resets."""

    waiting_schema = (
        "ms long, session string, high double, low double, close double, prior_close double, prior_atr double, "
        "trend_5 string, trend_15 string, trend_30 string"
    )
    state_schema = (
        "session string, phase string, side string, or_high double, or_low double, high double, low double"
    )

    def __init__(self, trend: bool, cutoffs: Cutoffs, buffer: float, quantity: int, tick: float, fraction: float, bar_size: str):
        self.trend, self.buffer, self.quantity, self.tick, self.fraction = trend, buffer, quantity, tick, fraction
        self.step = bar_seconds(bar_size)
        self.first, self.end, self.square_off = (clock(t) for t in (cutoffs.first_decision, cutoffs.entry_end, cutoffs.square_off))

    def breakout(self, close: float, high: float, low: float, top: float, bottom: float, before, prior_atr, trends: list) -> str | None:
        """Side of an entry at this bar; under the trend rules all trends must agree and the day's range be small enough."""
        side = "BUY" if close > high else ("SELL" if close < low else None)
        if side is None or not self.trend:
            return side
        reach = top - bottom if before is None else max(top - bottom, abs(top - before), abs(bottom - before))
        open_gate = prior_atr is not None and reach <= self.fraction * prior_atr
        return side if open_gate and set(trends) == {"up" if side == "BUY" else "down"} else None

    def apply(self, key: tuple, state: tuple | None, bars: pd.DataFrame) -> tuple[tuple, pd.DataFrame]:
        day, phase, entered, or_high, or_low, top, bottom = state or (None,) * 7
        events = []
        bars = bars.astype(object).where(bars.notna(), None)
        for ms, session, high, low, close, before, prior_atr, *trends in bars.itertuples(index=False, name=None):
            if session != day:
                day, phase, entered = session, "waiting", None
                or_high, or_low, top, bottom = high * (1.0 + self.buffer), low * (1.0 - self.buffer), high, low
            top, bottom = max(top, high), min(bottom, low)
            decision = (ms // 1000 + self.step) % 86_400
            stop = reason = None
            if phase == "waiting" and self.first <= decision < self.end:
                entered = self.breakout(close, or_high, or_low, top, bottom, before, prior_atr, trends)
                if entered is None:
                    continue
                phase = "in_position" if prior_atr is not None else "done"
                if phase == "done":
                    continue
                event, stop = "entry", _round_tick(or_low - prior_atr if entered == "BUY" else or_high + prior_atr, self.tick)
            elif phase == "in_position":
                if self.trend:
                    turned = trends[0] == ("down" if entered == "BUY" else "up")
                else:
                    turned = close < or_low if entered == "BUY" else close > or_high
                if not turned and decision < self.square_off:
                    continue
                phase, event, reason = "done", "exit", "reversal" if turned else "time"
            else:
                continue
            ts = pd.Timestamp(ms, unit="ms")
            events.append((key[0], pd.Timestamp(session).date(), event, ts, entered, close, stop, self.quantity, reason))
        names = [field.split()[0] for field in SIGNAL_OUTPUT.split(", ")]
        return (day, phase, entered, or_high, or_low, top, bottom), pd.DataFrame(events, columns=names)


class TrendBreakouts(Breakouts):
    """Breakouts under the trend rules of bars without trends: one state holds a symbol's trends and its position."""

    waiting_schema = Breakouts.waiting_schema.partition(", trend_")[0]
    state_schema = f"{Breakouts.state_schema}, {Trends.state_schema}"

    def __init__(self, trends: Trends, *rules):
        super().__init__(True, *rules)
        self.trends = trends

    def apply(self, key: tuple, state: tuple | None, bars: pd.DataFrame) -> tuple[tuple, pd.DataFrame]:
        *position, trackers = state or (None,)
        trackers, known = self.trends.apply(key, trackers and (trackers,), bars)
        position, events = super().apply(key, tuple(position) or None, bars.assign(**{f"trend_{m}": known[f"trend_{m}"] for m in TREND_MINUTES}))
        return (*position, *trackers), events


def stream_orb_signals(
    bars: DataFrame,
    context: DataFrame,
    sink: str,
    checkpoint: str,
    rules: str = "plain",
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
    buffer: float = 0.001,
    quantity: int = 75,
    tick: float = 0.05,
    fraction: float = 0.75,
    bar_size: str = "5 mins",
    period: int = 14,
    multiplier: float = 2.0,
    lateness: str = "1 hour",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Entry and exit events per (symbol, session) as bars stream in: waiting, in position, done.

    ``context`` is a static table of (symbol, session, prior_close,
    prior_atr), joined to the stream.  ``rules`` is ``plain`` (close through
    the opening range) or ``trend`` (entries need the 5-, 15- and 30-minute
    trends to agree and the session's true range to be within ``fraction`` of the
    prior ATR; exits follow the five-minute trend).  Bars may carry ``trend_5``,
    ``trend_15`` and ``trend_30``; else the stream keeps the trends itself, as
    :func:`stream_trends` does with ``period`` and ``multiplier``.  A session whose
    first breakout has no prior ATR gives no events.
    """
    trend = rules == "trend"
    given = trend and "trend_5" in bars.columns
    trends = [F.col(f"trend_{m}") if given else F.lit(None).cast("string").alias(f"trend_{m}") for m in TREND_MINUTES]
    ctx = context.select("symbol", F.col("session").cast("string"), "prior_close", "prior_atr")
    src = _timed(bars.select("symbol", "ts", "session", "high", "low", "close", *trends), lateness)
    terms = (cutoffs, buffer, quantity, tick, fraction, bar_size)
    machine = TrendBreakouts(Trends(period, multiplier), *terms) if trend and not given else Breakouts(trend, *terms)
    out = src.join(ctx, ["symbol", "session"], "left").groupBy("symbol").transformWithStateInPandas(
        machine, SIGNAL_OUTPUT, "Append", "EventTime"
    )
    return start_stateful(out, sink, checkpoint, trigger)
