"""Schema definitions for the firm's source tables.

Timestamps are timezone-naive; the comments say whether they are UTC or Chicago local time. "Nano"
amounts are whole units scaled by 1e9.
"""

SCHEMAS = {
    # Executions from the live feed and the later backfill, in Chicago time. Quantities are nano
    # units in market `crypto` and whole contracts in market `futures`.
    "fills": """
        tid bigint, feed string, market string, trader string, client string, account string,
        endpoint string, symbol string, side string, last_fill_quantity bigint,
        last_fill_price double, fill_time timestamp_ntz, trade_date date,
        insert_time timestamp_ntz, order_type string, order_status string, liquidity_flag string,
        fill_id string
    """,
    # The trading system's end-of-day positions, PnL and fees, in nano units of `product`.
    "trading_eod": """
        trade_date date, trader string, client string, endpoint string, account string,
        symbol string, product string, entry_type string, amount bigint
    """,
    # Operations ledger balances at the end of each UTC day. Its dates define the reporting days.
    "eod_balances": """
        account string, balance decimal(38,9), balance_type string, currency string,
        date_utc date, as_of_utc timestamp_ntz, seconds_from_00utc int
    """,
    # Raw balances polled from the venues, in Chicago time. `shape` identifies the record layout.
    "balance_feeds": """
        account string, endpoint string, shape string, currency string, sub_key string,
        amount decimal(38,9), locked decimal(38,9), unrealized decimal(38,9), as_of timestamp_ntz
    """,
    # Risk system snapshots of derivative positions, as maps keyed by symbol, in Chicago time.
    "position_snapshots": """
        account string, exchange string, snapshot_time timestamp_ntz, long_positions string,
        short_positions string, long_positions_notional string, short_positions_notional string,
        long_unrealized_pnls string, short_unrealized_pnls string, mark_prices string
    """,
    # Daily bank cash balances; `trade_date` is a yyyyMMdd string.
    "bank_balances": """
        id bigint, api_name string, bank_account string, currency string, balance decimal(38,9),
        trade_date string, insert_time timestamp_ntz, source string
    """,
    # Intraday prices from the index, venue, futures, settlement and option feeds, in UTC.
    "price_ticks": """
        symbol string, feed string, endpoint string, tick_time timestamp_ntz, price double,
        strike double, expiration timestamp_ntz, delta double, mark_iv double
    """,
    # Raw CSV files delivered to the inbox, one row per file. Timestamps are in UTC.
    "inbox_files": "file_name string, arrived_at timestamp_ntz, content string",
    # Manually maintained configuration, one row per raw account or report label.
    "account_config": """
        account string, source_table string, asset_label string, loan_label string,
        split_rule string, lender_code string, account_type string, endpoint string,
        nav_section string, strategy string, line_no bigint, alert_muted boolean,
        loan_terms struct<
            token: string, principal: double, rate: double, basis: int, first_day: date,
            interest_paid: double
        >
    """,
    # Instrument definitions. A relisted symbol has several rows; the highest id is current.
    "instruments": """
        id bigint, symbol string, symbol_exch string, symbol_root string, exchange string,
        endpoint string, instrument_type string, currency_position string, currency_quote string,
        currency_settlement string, expiration_time timestamp_ntz, is_linear int, is_active int,
        contract_size double, qty_multiplier double, tick_size double, raw_content string
    """,
    # Closing prices from the aggregator, desk, venue and settlement sources.
    "daily_marks": """
        mark_id bigint, source string, mark_date date, symbol string, endpoint string,
        price double, name string, volume double, cap_rank int
    """,
    # Manually maintained lists and mappings, one row per kind and name.
    "report_rules": """
        kind string, name string, target string, amount double, start_date date, end_date date
    """,
}

# The event date or timestamp column of each table that grows daily.
TIME_COLUMNS = {
    "fills": "trade_date",
    "trading_eod": "trade_date",
    "eod_balances": "date_utc",
    "balance_feeds": "as_of",
    "position_snapshots": "snapshot_time",
    "price_ticks": "tick_time",
    "daily_marks": "mark_date",
}

# Expected primary keys. The sources don't enforce uniqueness, so no report relies on it.
PRIMARY_KEYS = {
    "fills": ("feed", "tid"),
    "trading_eod": (
        "trade_date",
        "trader",
        "client",
        "endpoint",
        "account",
        "symbol",
        "product",
        "entry_type",
    ),
    "eod_balances": ("date_utc", "account", "currency", "balance_type"),
    "balance_feeds": ("account", "endpoint", "shape", "currency", "sub_key", "as_of"),
    "position_snapshots": ("account", "snapshot_time"),
    "price_ticks": ("feed", "endpoint", "symbol", "tick_time"),
    "bank_balances": ("id",),
    "instruments": ("id",),
}
