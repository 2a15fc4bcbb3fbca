"""File sources and sinks: bar CSV files, instrument lists and the published bar store.

Parquet is the working format; CSV is for exchange with other programs.
Writers partition by symbol (and grain), so each symbol's data set can be
replaced on its own, and readers take an explicit schema instead of
inferring one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.times import parse_bar_time
from barwise.operators.records import parse_number
from barwise.sources import versions

BAR_CSV_SCHEMA = "Date string, Open double, High double, Low double, Close double, Volume bigint"
UNIVERSE_SCHEMA = (
    "broker_symbol string, description string, symbol string, currency string, con_id bigint"
)
STORE_SCHEMA = (
    "ts timestamp_ntz, open double, high double, low double, close double, volume bigint, "
    "fetched_at timestamp_ntz, symbol string"
)
MINUTE_GRAIN, DAILY_GRAIN = "5 mins", "1 day"


def bar_csv_frame(bars: DataFrame, grain: str) -> DataFrame:
    """Bars as CSV export rows: grain, symbol, ts and the text ``date`` (yyyy-MM-dd HH:mm:ss)."""
    return bars.select(
        F.lit(grain).alias("grain"),
        "symbol",
        "ts",
        F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("date"),
        "open", "high", "low", "close", "volume",
    )


def write_bars_csv(rows: DataFrame, path: str) -> None:
    """One UTF-8 CSV data set per (grain, symbol), sorted by time, header Date,Open,High,Low,Close,Volume.

    Rows are clustered by (grain, symbol) so each data set is one sorted
    file; a symbol's bar history is bounded by calendar time, not by the
    size of the raw tables.
    """
    out = rows.select(
        "grain", "symbol", "ts",
        F.col("date").alias("Date"), F.col("open").alias("Open"), F.col("high").alias("High"),
        F.col("low").alias("Low"), F.col("close").alias("Close"), F.col("volume").alias("Volume"),
    )
    (
        out.repartition("grain", "symbol")
        .sortWithinPartitions("grain", "symbol", "ts")
        .drop("ts")
        .write.mode("overwrite")
        .partitionBy("grain", "symbol")
        .option("header", True)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_bar_csv_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a store written by :func:`write_bars_csv` back as typed rows."""
    schema = BAR_CSV_SCHEMA + ", grain string, symbol string"
    df = spark.read.schema(schema).option("header", True).option("basePath", path).csv(path)
    return df.select(
        "grain", "symbol",
        F.to_timestamp("Date", "yyyy-MM-dd HH:mm:ss").cast("timestamp_ntz").alias("ts"),
        F.col("Date").alias("date"), F.col("Open").alias("open"), F.col("High").alias("high"),
        F.col("Low").alias("low"), F.col("Close").alias("close"), F.col("Volume").alias("volume"),
    )


def file_lines(files: DataFrame) -> DataFrame:
    """Lines of per-symbol bar files as text cells: one ``file_name`` and ``content`` a row go in.

    Columns: file_name, symbol and suffix (``_Minute``, ``_Daily`` or none) from
    the name, timed (the file has times of day), line (from 0), date, open, high,
    low, close and volume.  The header names the columns; a missing one is null.
    """
    stem = F.regexp_replace("file_name", r"\.csv$", "")
    lines = files.select(
        "file_name",
        F.regexp_replace(stem, r"_(Minute|Daily)$", "").alias("symbol"),
        F.regexp_extract(stem, r"_(Minute|Daily)$", 0).alias("suffix"),
        F.contains("content", F.lit(":")).alias("timed"),
        F.split("content", r"\r?\n").alias("lines"),
    )
    header = F.split(F.get("lines", F.lit(0)), ",")
    body = F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0)))
    cells = lines.select(
        "file_name", "symbol", "suffix", "timed", header.alias("header"), F.posexplode(body).alias("line", "text")
    ).filter(F.length("text") > 0).withColumn("cells", F.split("text", ","))

    def cell(*names: str) -> Column:
        # a column that the header lacks has position 0, and so no value
        found = [F.try_element_at("cells", F.nullif(F.array_position("header", F.lit(n)), F.lit(0)).cast("int")) for n in names]
        return F.coalesce(*found)

    return cells.select(
        "file_name", "symbol", "suffix", "timed", "line", cell("Date", "DateTime").alias("date"),
        *[cell(n).alias(n.lower()) for n in ("Open", "High", "Low", "Close", "Volume")],
    )


def bars_from_files(files: DataFrame) -> DataFrame:
    """Bars of per-symbol files, one ``file_name`` and ``content`` a row.

    Files are named ``X_Minute.csv`` (five-minute bars), ``X_Daily.csv`` (daily)
    or ``X.csv`` (daily if no line has a time of day), X being the symbol.  The
    header names the columns: ``Date`` or ``DateTime``, prices, and ``Volume``
    if there is one.  Lines may end in CRLF or LF.  ``ts_ok`` flags rows whose
    time doesn't parse.  Columns: symbol, grain, ts, ts_ok, date, open, high,
    low, close, volume.
    """
    ts = parse_bar_time("date")
    grain = F.coalesce(
        F.when(F.col("suffix") == "_Minute", MINUTE_GRAIN).when(F.col("suffix") == "_Daily", DAILY_GRAIN),
        F.when(F.col("timed"), MINUTE_GRAIN).otherwise(DAILY_GRAIN),
    )
    return file_lines(files).select(
        "symbol", grain.alias("grain"), ts.alias("ts"), ts.isNotNull().alias("ts_ok"), "date",
        *[F.col(c).try_cast("double").alias(c) for c in ("open", "high", "low", "close")],
        F.col("volume").try_cast("double").cast("bigint").alias("volume"),
    )


def collected_bars(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bars, unreadable) of the collectors' ``X_Minute.csv`` and ``X_Daily.csv`` files; other files don't count.

    bars: grain, symbol, session, ts, prices and volume of lines with a readable
    time and four prices and a volume other than 0.  Of a file's lines with the same time the last
    one counts.  unreadable: file_name, line and cells of lines without a readable
    time or price.
    """
    daily = F.col("suffix") == "_Daily"
    ts = F.when(daily, parse_bar_time("date", ("yyyy-MM-dd",))).otherwise(parse_bar_time("date", ("yyyy-MM-dd HH:mm:ss",)))
    lines = file_lines(files).where(F.col("suffix") != "").withColumn("ts", ts)
    numbers = {c: parse_number(c) for c in ("open", "high", "low", "close")}
    readable = F.col("ts").isNotNull()
    for number in numbers.values():
        readable &= number.isNotNull()
    good = lines.where(readable).withColumns(numbers | {"volume": parse_number("volume").cast("bigint")})
    good = good.where(~F.col("volume").eqNullSafe(0))
    values = F.struct("line", *numbers, "volume")
    grain = F.when(daily, DAILY_GRAIN).otherwise(MINUTE_GRAIN)
    last = good.groupBy(grain.alias("grain"), "symbol", "ts").agg(F.max(values).alias("bar"))
    bars = last.select("grain", "symbol", F.to_date("ts").alias("session"), "ts", *[f"bar.{c}" for c in numbers], "bar.volume")
    return bars, lines.where(~readable).select("file_name", "line", "date", *numbers, "volume")


def read_bars_csv(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """Bars of the per-symbol files in a folder (see :func:`bars_from_files`), each read by one task."""
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    files = spark.read.option("pathGlobFilter", pattern).text(path, wholetext=True)
    return bars_from_files(files.select(name.alias("file_name"), F.col("value").alias("content")))


#: Values are written as they are: spaces kept, quotes doubled, line ends inside quotes.
PLAIN_CSV = {
    "header": True, "multiLine": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_universe_csv(universe: DataFrame, path: str) -> None:
    """Instrument list as CSV with a header and no index column."""
    universe.write.mode("overwrite").options(**PLAIN_CSV).csv(path)


def read_universe_csv(spark: SparkSession, path: str, schema: str = UNIVERSE_SCHEMA) -> DataFrame:
    """Read an instrument list written with a header; values may span lines."""
    return spark.read.schema(schema).options(**PLAIN_CSV).csv(path)


def publish_store(bars: DataFrame, store: str, requests: DataFrame | None = None, number: int | None = None) -> None:
    """Replace the published history of every symbol in ``bars`` at once and leave the others.

    ``requests`` lists the symbols to replace, one without bars included, and may
    carry more columns for the store's manifest (see :mod:`barwise.sources.versions`).
    """
    rows = bars.select("ts", "open", "high", "low", "close", "volume", "fetched_at", "symbol")
    versions.publish(rows, store, "symbol", ("ts",), requests, number)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The published store as (symbol, ts, open, high, low, close, volume, fetched_at)."""
    rows = versions.current(spark, store, "symbol", STORE_SCHEMA)
    return rows.select("symbol", "ts", "open", "high", "low", "close", "volume", "fetched_at")
