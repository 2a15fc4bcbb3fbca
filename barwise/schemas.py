"""Declared schemas of the stored tables and of the tables the library produces.

Times are exchange time without a zone (``timestamp_ntz``); prices are doubles.
"""

BAR_RECORDS = (
    "symbol string, bar_size string, fetched_at timestamp_ntz, date string, "
    "open double, high double, low double, close double, volume bigint"
)
BARS = (
    "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume bigint"
)
TICKS = "seq bigint, symbol string, ts timestamp_ntz, price double, size bigint"
QUOTE_TICKS = "seq bigint, symbol string, ts timestamp_ntz, field int, price double, size bigint"
CONTRACTS = (
    "con_id bigint, symbol string, local_symbol string, sec_type string, exchange string, "
    "primary_exchange string, currency string, multiplier double, expiry date, market_name string, "
    "long_name string, industry string, category string, subcategory string, time_zone string, "
    "trading_hours string, has_options boolean"
)
LISTING_PAGES = "page_id bigint, url string, html string"
WATCHLIST = "broker_symbol string, description string, symbol string, currency string, con_id bigint"
UNIVERSE = WATCHLIST
INTENTS = (
    "parent_id bigint, account string, symbol string, ts timestamp_ntz, action string, quantity double, "
    "limit_price double, target1 double, target2 double, stop_price double, trigger_price double, "
    "adjusted_stop_price double"
)
ORDER_STATUS = (
    "seq bigint, account string, order_id bigint, perm_id bigint, symbol string, ts timestamp_ntz, "
    "status string, filled double, remaining double, avg_fill_price double, commission double, "
    "init_margin double, maint_margin double, why_held string, warning string, is_api boolean"
)
EXECUTIONS = (
    "exec_id string, account string, order_id bigint, con_id bigint, ts timestamp_ntz, shares double, "
    "last_liquidity int"
)
POSITIONS = "seq bigint, account string, symbol string, ts timestamp_ntz, position double, avg_cost double"
ACCOUNT_VALUES = "seq bigint, account string, ts timestamp_ntz, tag string, value string, currency string"
MESSAGES = "seq bigint, ts timestamp_ntz, req_id bigint, code int, message string"
BAR_FILES = "file_name string, content string"
ORDER_LEGS = (
    "account string, order_id bigint, parent_id bigint, symbol string, action string, order_type string, "
    "quantity double, limit_price double, aux_price double, transmit boolean, scale_first_size int, "
    "scale_next_size int, scale_increment double, trigger_price double, adjusted_stop_price double"
)

TABLES = {
    "bar_records": BAR_RECORDS,
    "ticks": TICKS,
    "quote_ticks": QUOTE_TICKS,
    "contracts": CONTRACTS,
    "listing_pages": LISTING_PAGES,
    "watchlist": WATCHLIST,
    "intents": INTENTS,
    "order_status": ORDER_STATUS,
    "executions": EXECUTIONS,
    "positions": POSITIONS,
    "account_values": ACCOUNT_VALUES,
    "messages": MESSAGES,
    "bar_files": BAR_FILES,
}
