"""Instrument universe: listing pages to a stock universe, contract lookups and screens.

Stored listing pages are parsed inside the JVM: the n-th ``table`` element, its
``tr`` rows in document order and their ``td`` or ``th`` cells.  Cell text has
tags removed and character references decoded, and is not trimmed.  Lookups against ``contracts`` are keyed joins; the two that are not
naturally equi-joins (prefix search, front futures contract) are turned into
equi-joins by exploding the bounded side: a symbol's prefixes, a contract's
days as front month.
"""

from __future__ import annotations

import json
from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.operators.bars import with_ts
from barwise.operators.records import latest

COMMENT = r"(?s)<!--.*?-->"
TABLE_TAG = r"(?i)(?=</?table\b)"
# rows and cells may leave out their end tags
ROW = r"(?is)<tr\b.*?(?=</tr\b|<tr\b|\z)"
TD = r"(?is)<td\b[^>]*>(.*?)(?=</?t[dhr]\b|\z)"
TH = r"(?is)<th\b[^>]*>(.*?)(?=</?t[dhr]\b|\z)"
TAG = r"<[^>]*>"
REFERENCE = r"&(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[a-zA-Z][a-zA-Z0-9]*);"
#: Characters of named references; a hard space counts as a space.
NAMED = {name: chr(code) for name, code in name2codepoint.items()} | {"apos": "'", "nbsp": " "}
LISTING_COLUMNS = ("broker_symbol", "description", "symbol", "currency")
# Listing rows that are not stocks: a repeated header, two indices and four currency pairs.
EXCLUDED_SYMBOLS = ("Symbol", "NIFTY", "BANKNIFTY", "USDINR", "EURINR", "GBPINR", "JPYINR")
HEADER_FIRST = "IB Symbol"
DESCRIPTION_HEADING = "Product Description"


def decoded_text(text: Column) -> Column:
    """``text`` with named and numeric character references decoded once; unknown ones stay."""
    named = F.from_json(F.lit(json.dumps(NAMED)), "map<string,string>")

    def character(name: Column) -> Column:
        code = F.when(name.rlike("^#[xX]"), F.conv(F.substring(name, 3, 6), 16, 10)).otherwise(F.substring(name, 2, 7)).cast("int")
        valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        numeric = F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")).otherwise("\ufffd")
        plain = F.concat(F.lit("&"), name, F.lit(";"))
        return F.when(name.startswith("#"), numeric).otherwise(F.coalesce(F.try_element_at(named, name), plain))

    found = F.transform(F.regexp_extract_all(text, F.lit(REFERENCE), 1), character)
    between = F.split(text, REFERENCE, -1)
    pieces = F.zip_with(between, found, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return F.when(F.contains(text, F.lit("&")), F.array_join(pieces, "")).otherwise(text)


def cell_text(html: Column) -> Column:
    """Text of a cell's inner HTML: tags removed, references decoded, not trimmed."""
    return decoded_text(F.regexp_replace(html, TAG, ""))


def table_html(html: Column, index: int) -> Column:
    """Inner HTML of the ``index``-th table (0-based, in order of start tags), or null; comments don't count.

    The page is cut before every table tag, and a depth counter tells where the table
    ends.  Of tables inside it only the text stays, in the cell that holds them.
    """
    start = F.struct(F.lit(0).alias("seen"), F.lit(0).alias("depth"), F.lit(0).alias("inside"), F.lit("").alias("text"))

    def step(at: Column, piece: Column) -> Column:
        opens, closes = piece.rlike(r"(?i)^<table\b"), piece.rlike(r"(?i)^</table\b")
        seen = at["seen"] + opens.cast("int")
        depth = F.greatest(at["depth"] + opens.cast("int") - closes.cast("int"), F.lit(0))
        # depth of the wanted table while it is open, 0 before, -1 after
        inside = (
            F.when(opens & (seen == index + 1), depth).when((at["inside"] > 0) & (depth < at["inside"]), -1).otherwise(at["inside"])
        )
        text = F.when(depth == inside, piece).when(inside > 0, F.regexp_replace(piece, TAG, "")).otherwise("")
        return F.struct(seen.alias("seen"), depth.alias("depth"), inside.alias("inside"), F.concat(at["text"], text).alias("text"))

    pieces = F.split(F.regexp_replace(html, COMMENT, ""), TABLE_TAG)
    return F.reduce(pieces, start, step, lambda at: F.when(at["inside"] != 0, at["text"]))


def table_rows(pages: DataFrame, index: int = 2) -> DataFrame:
    """(page_id, row_no, row_html) for every ``tr`` of the ``index``-th table (0-based) of each page.

    Pages with fewer tables give no rows.
    """
    table = pages.select("page_id", table_html(F.col("html"), index).alias("table"))
    rows = table.select("page_id", F.posexplode(F.regexp_extract_all("table", F.lit(ROW), 0)).alias("row_no", "row_html"))
    return rows.withColumn("row_no", F.col("row_no").cast("int"))


def _cells(row_html: Column, pattern: str) -> Column:
    return F.transform(F.regexp_extract_all(row_html, F.lit(pattern), 1), cell_text)


def extract_html_table(pages: DataFrame, index: int = 2, width: int = 4, cell: str = "td") -> DataFrame:
    """(page_id, row_no, cells): rows of the table with exactly ``width`` cells of kind ``cell``.

    Other rows (header rows of ``th`` cells, short rows) are skipped but keep
    their place in ``row_no``.
    """
    pattern = TD if cell == "td" else TH
    rows = table_rows(pages, index).withColumn("cells", _cells(F.col("row_html"), pattern))
    return rows.filter(F.size("cells") == width).select("page_id", "row_no", "cells")


def listing_rows(pages: DataFrame, index: int = 2) -> DataFrame:
    """Data rows of each page's listing as named columns."""
    cells = extract_html_table(pages, index, len(LISTING_COLUMNS), "td")
    return cells.select(
        "page_id", "row_no", *[F.get("cells", i).alias(name) for i, name in enumerate(LISTING_COLUMNS)]
    )


def promote_header(pages: DataFrame, index: int = 2, width: int = 4) -> DataFrame:
    """Column names of each page's listing from its first row of ``width`` header cells.

    ``header_ok`` is true when the first name is the expected first heading;
    the description heading is then shortened.  Pages with the table but no
    such row give ``header_ok`` false and null names; pages without the
    table give no row.
    """
    with_table = pages.filter(table_html(F.col("html"), index).isNotNull()).select("page_id")
    heads = (
        table_rows(pages, index)
        .withColumn("names", _cells(F.col("row_html"), TH))
        .filter(F.size("names") == width)
        .groupBy("page_id")
        .agg(F.min_by("names", "row_no").alias("names"))
    )
    ok = F.coalesce(F.get("names", 0) == F.lit(HEADER_FIRST), F.lit(False))
    names = [F.get("names", i) for i in range(width)]
    names[1] = F.when(ok, F.lit(DESCRIPTION_HEADING)).otherwise(names[1])
    return with_table.join(heads, "page_id", "left").select(
        "page_id", *[n.alias(f"name{i + 1}") for i, n in enumerate(names)], ok.alias("header_ok")
    )


def header_check(pages: DataFrame, index: int = 2) -> DataFrame:
    """(page_id, header_ok): the first row with header cells starts with the expected first heading.

    Every page gets a row; pages without a header row (or without the table)
    are not ok.
    """
    heads = (
        table_rows(pages, index)
        .withColumn("names", _cells(F.col("row_html"), TH))
        .filter(F.size("names") > 0)
        .groupBy("page_id")
        .agg(F.min_by(F.get("names", 0), "row_no").alias("first_name"))
    )
    return pages.select("page_id").join(heads, "page_id", "left").select(
        "page_id", F.coalesce(F.col("first_name") == F.lit(HEADER_FIRST), F.lit(False)).alias("header_ok")
    )


def union_pages(*tables: DataFrame) -> DataFrame:
    """Append listing row tables by column name, keeping repeated rows."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def drop_incomplete(rows: DataFrame, columns=LISTING_COLUMNS) -> DataFrame:
    """Drop rows with a missing (null) field; empty text is not missing."""
    return rows.na.drop("any", subset=list(columns))


def exclude_symbols(rows: DataFrame, excluded=EXCLUDED_SYMBOLS, column: str = "symbol") -> DataFrame:
    """Drop rows whose ``column`` is exactly one of ``excluded``; everything else stays."""
    return rows.filter(F.coalesce(~F.col(column).isin(*excluded), F.lit(True)))


def stock_ids(contracts: DataFrame) -> DataFrame:
    """(symbol, con_id, match_count): smallest stock contract id per exact symbol and how many there are."""
    return (
        contracts.filter(F.col("sec_type") == "STK")
        .groupBy("symbol")
        .agg(F.min("con_id").alias("con_id"), F.count(F.lit(1)).alias("match_count"))
    )


def attach_contract_ids(rows: DataFrame, contracts: DataFrame, key: str = "broker_symbol") -> DataFrame:
    """Add the smallest stock contract id whose symbol equals ``key`` exactly, with the match count.

    The contracts side is aggregated to one row per symbol first, so the
    left join never multiplies listing rows.
    """
    ids = stock_ids(contracts).withColumnRenamed("symbol", "_key")
    return (
        rows.join(ids, rows[key] == ids["_key"], "left")
        .drop("_key")
        .withColumn("match_count", F.coalesce(F.col("match_count"), F.lit(0)).cast("bigint"))
    )


def prepare_watchlist(watchlist: DataFrame) -> DataFrame:
    """Complete rows only, one per broker symbol with its highest contract id, sorted by symbol."""
    complete = watchlist.na.drop("any")
    return (
        complete.groupBy("broker_symbol")
        .agg(F.max(F.col("con_id").cast("bigint")).alias("con_id"))
        .orderBy("broker_symbol")
    )


def resolve_contracts(watchlist: DataFrame, contracts: DataFrame) -> DataFrame:
    """Every watchlist request expanded into its matching stock contracts, or one row of nulls.

    A match has sec_type STK, the same symbol and the same currency, and the
    same exchange when the requests carry an ``exchange`` column with a
    value; ``match_count`` is the request's number of matches.
    """
    with_exchange = "exchange" in watchlist.columns
    requests = watchlist.filter(F.col("broker_symbol").isNotNull()).select(
        "broker_symbol", F.col("currency").alias("_currency"), F.col("con_id").alias("request_con_id"),
        *([F.col("exchange").alias("_exchange")] if with_exchange else []),
    )
    stk = contracts.filter(F.col("sec_type") == "STK").select(
        F.col("symbol").alias("_symbol"), "currency", "con_id", "exchange", "local_symbol", "long_name", "industry", "time_zone"
    )
    cond = (requests["broker_symbol"] == stk["_symbol"]) & (requests["_currency"] == stk["currency"])
    if with_exchange:
        # An exchange given in the request must match; a missing one matches any.
        # Match counts come from the contracts side, per (symbol, currency) and
        # per (symbol, currency, exchange), so repeated requests do not inflate them.
        cond = cond & (requests["_exchange"].isNull() | (requests["_exchange"] == stk["exchange"]))
        counts = stk.select(
            "_symbol", "currency", "exchange",
            F.count(F.lit(1)).over(Window.partitionBy("_symbol", "currency")).alias("_n_any"),
            F.count(F.lit(1)).over(Window.partitionBy("_symbol", "currency", "exchange")).alias("_n_exchange"),
        )
        matched = requests.join(stk, cond, "left").join(
            counts.select("_symbol", "currency", "exchange", "_n_any", "_n_exchange").distinct(),
            ["_symbol", "currency", "exchange"],
            "left",
        )
        match_count = F.coalesce(
            F.when(F.col("_exchange").isNull(), F.col("_n_any")).otherwise(F.col("_n_exchange")), F.lit(0)
        )
        return matched.select(
            "broker_symbol", "request_con_id", match_count.cast("bigint").alias("match_count"),
            "con_id", "exchange", "local_symbol", "long_name", "industry", "time_zone",
        )
    stk = stk.withColumn("match_count", F.count(F.lit(1)).over(Window.partitionBy("_symbol", "currency")))
    return requests.join(stk, cond, "left").select(
        "broker_symbol",
        "request_con_id",
        F.coalesce(F.col("match_count"), F.lit(0)).cast("bigint").alias("match_count"),
        "con_id", "exchange", "local_symbol", "long_name", "industry", "time_zone",
    )


def search_symbols(patterns: DataFrame, contracts: DataFrame) -> DataFrame:
    """Case-insensitive prefix search of contract symbols for each pattern.

    Each contract symbol is exploded into its lower-cased prefixes, the empty
    one included, which an empty pattern matches.  So the search is an equi-join on the prefix; the exploded side grows with the
    number of contracts times symbol length, never with patterns x contracts.
    Returns pattern, match_count and the first match by (symbol, con_id).
    """
    pats = patterns.filter(F.col("pattern").isNotNull()).distinct()
    lengths = F.sequence(F.lit(0), F.length("symbol"))
    prefixes = contracts.filter(F.col("symbol").isNotNull()).select(
        "symbol", "con_id", "sec_type", F.explode(lengths).alias("_n")
    ).select(F.substring(F.lower("symbol"), 1, F.col("_n")).alias("_prefix"), "symbol", "con_id", "sec_type")
    hits = prefixes.groupBy("_prefix").agg(
        F.count(F.lit(1)).alias("match_count"),
        F.min(F.struct("symbol", "con_id", "sec_type")).alias("_first"),
    )
    joined = pats.join(hits, F.lower(pats["pattern"]) == hits["_prefix"], "left")
    return joined.select(
        "pattern",
        F.coalesce(F.col("match_count"), F.lit(0)).cast("bigint").alias("match_count"),
        F.col("_first.symbol").alias("first_symbol"),
        F.col("_first.con_id").alias("first_con_id"),
        F.col("_first.sec_type").alias("first_sec_type"),
    )


def latest_last_price(quote_ticks: DataFrame, field: int = 4) -> DataFrame:
    """(symbol, last): price of each symbol's newest tick of ``field`` by (ts, seq)."""
    ticks = quote_ticks.filter(F.col("field") == field)
    return latest(ticks, ["symbol"], ["price"]).withColumnRenamed("price", "last")


def screen_instruments(
    contracts: DataFrame,
    quote_ticks: DataFrame,
    sec_type: str = "STK",
    exchange: str = "NSE",
    has_options: bool = True,
    min_usd: float = 0.0,
    max_usd: float = 2.0,
    rupees_per_usd: float = 83.0,
) -> DataFrame:
    """Contracts of a type and exchange, optionable, whose latest last price in USD lies strictly inside a band."""
    picked = contracts.filter(
        (F.col("sec_type") == sec_type) & (F.col("exchange") == exchange) & (F.col("has_options") == F.lit(has_options))
    ).select("con_id", "symbol")
    usd = F.col("last") / F.lit(float(rupees_per_usd))
    return (
        picked.join(latest_last_price(quote_ticks), "symbol", "inner")
        .withColumn("usd_price", usd)
        .filter((F.col("usd_price") > min_usd) & (F.col("usd_price") < max_usd))
        .select("con_id", "symbol", "last", "usd_price")
    )


def rank_by_trade_count(ticks: DataFrame, screened: DataFrame, k: int = 50) -> DataFrame:
    """Top ``k`` screened symbols by distinct trade ticks, ties by symbol, with rank and result count.

    Ticks are counted per symbol after de-duplicating on (symbol, seq), which
    Spark does as a two-level aggregate, so a heavily traded symbol is
    combined map-side.  Ordering and limit run as one top-k; the rank window
    sees only those k rows.
    """
    counts = ticks.select("symbol", "seq").distinct().groupBy("symbol").agg(F.count(F.lit(1)).alias("trade_count"))
    symbols = screened.select("symbol").distinct()
    top = (
        symbols.join(counts, "symbol", "left")
        .withColumn("trade_count", F.coalesce(F.col("trade_count"), F.lit(0)).cast("bigint"))
        .orderBy(F.desc("trade_count"), F.asc("symbol"))
        .limit(int(k))
    )
    w = Window.orderBy(F.desc("trade_count"), F.asc("symbol"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "symbol",
        "trade_count",
        F.count(F.lit(1)).over(Window.partitionBy()).cast("bigint").alias("result_count"),
    )


def daily_futures_bars(records: DataFrame, bar_size: str = "1 day") -> DataFrame:
    """Newest daily bar per (symbol, session) from dates written as yyyyMMdd."""
    daily = with_ts(records.filter(F.col("bar_size") == bar_size), "date", ("yyyyMMdd",), "_day")
    daily = daily.withColumn("session", F.to_date("_day")).filter(F.col("session").isNotNull())
    return latest(daily, ["symbol", "session"], ["open", "high", "low", "close", "volume"], order=("fetched_at",))


def futures_chain(contracts: DataFrame) -> DataFrame:
    """Futures of every continuous root with the expiry of the root's previous contract.

    A contract is the front contract on the days after the previous expiry up
    to and including its own.
    """
    roots = contracts.filter(F.col("sec_type") == "CONTFUT").select(F.col("symbol").alias("root")).distinct()
    fut = contracts.filter((F.col("sec_type") == "FUT") & F.col("expiry").isNotNull()).select(
        F.col("symbol").alias("root"), "local_symbol", "multiplier", "con_id", "expiry"
    )
    fut = fut.join(roots, "root", "left_semi")
    w = Window.partitionBy("root").orderBy("expiry", "con_id")
    return fut.withColumn("prev_expiry", F.lag("expiry").over(w))


def front_contract(days: DataFrame, contracts: DataFrame) -> DataFrame:
    """Front futures contract of every root on every day of ``days``.

    Each contract's front-month days (after the previous expiry, up to its
    own, clipped to the first and last of ``days``) are exploded, so days are
    matched by an equi-join.  The exploded rows are bounded by roots x calendar
    days.
    """
    days = days.select("day").distinct()
    asked = days.agg(F.struct(F.min("day").alias("first"), F.max("day").alias("last"))).scalar()
    lo = F.greatest(F.coalesce(F.date_add("prev_expiry", 1), asked["first"]), asked["first"])
    spans = futures_chain(contracts).withColumns({"lo": lo, "hi": F.least("expiry", asked["last"])}).filter("lo <= hi")
    return spans.withColumn("day", F.explode(F.sequence("lo", "hi"))).join(days, "day").select(
        "root", "day", "local_symbol", "multiplier", "con_id", "expiry"
    )


def continuous_futures(daily: DataFrame, contracts: DataFrame, drop_zero_volume: bool = True) -> DataFrame:
    """One unadjusted daily series per root, each day taken from that day's front contract.

    Daily bars join the futures chain on their contract's local symbol; a bar
    belongs to the series when its day lies in the contract's front-month
    span.  Days whose front contract has no bar give no row.
    """
    chain = futures_chain(contracts)
    bars = daily.withColumnRenamed("symbol", "local_symbol")
    joined = bars.join(chain, "local_symbol", "inner").filter(
        (F.col("session") <= F.col("expiry"))
        & (F.col("prev_expiry").isNull() | (F.col("session") > F.col("prev_expiry")))
    )
    if drop_zero_volume:
        joined = joined.filter(~F.col("volume").eqNullSafe(0))
    return joined.select(
        "root", "session", "local_symbol", "con_id", "expiry", "multiplier", "open", "high", "low", "close", "volume"
    )
