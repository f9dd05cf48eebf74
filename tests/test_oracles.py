"""Each job compared with a DuckDB statement of what it returns, at sf0.01 and on odd rows."""

from __future__ import annotations

import os

import pytest

from closingbell.plans import bars, calendar, cleaning, feeds, instruments, portfolio, storage
from tests.conftest import assert_same, data_root, duck

CASES = [
    (calendar.trading_calendar, calendar.TRADING_CALENDAR_SQL),
    (calendar.date_spine, calendar.DATE_SPINE_SQL),
    (calendar.last_trading_days, calendar.LAST_TRADING_DAYS_SQL),
    (calendar.keep_trading_days, calendar.KEEP_TRADING_DAYS_SQL),
    (calendar.common_increment_dates, calendar.COMMON_INCREMENT_DATES_SQL),
    (calendar.date_bounds, calendar.DATE_BOUNDS_SQL),
    (calendar.market_has_rows, calendar.MARKET_HAS_ROWS_SQL),
    (calendar.attach_trading_age, calendar.ATTACH_TRADING_AGE_SQL),
    (calendar.resume_dates, calendar.RESUME_DATES_SQL),
    (calendar.expected_daily_files, calendar.EXPECTED_DAILY_FILES_SQL),
    (calendar.expected_range_files, calendar.EXPECTED_RANGE_FILES_SQL),
    (calendar.missing_files, calendar.MISSING_FILES_SQL),
    (bars.dedup_deliveries, bars.DEDUP_DELIVERIES_SQL),
    (bars.latest_delivery_per_key, bars.LATEST_DELIVERY_PER_KEY_SQL),
    (bars.merge_archive, bars.MERGE_ARCHIVE_SQL),
    (bars.bootstrap_archive, bars.BOOTSTRAP_ARCHIVE_SQL),
    (bars.write_yearly_archive, bars.WRITE_YEARLY_ARCHIVE_SQL),
    (bars.upsert_bars, bars.UPSERT_BARS_SQL),
    (bars.expected_grid, bars.EXPECTED_GRID_SQL),
    (bars.find_gaps, bars.FIND_GAPS_SQL),
    (bars.bars_with_gaps, bars.BARS_WITH_GAPS_SQL),
    (bars.fill_gaps, bars.FILL_GAPS_SQL),
    (bars.history_with_fills, bars.HISTORY_WITH_FILLS_SQL),
    (cleaning.drop_zero_nav, cleaning.DROP_ZERO_NAV_SQL),
    (cleaning.detect_scale_jumps, cleaning.DETECT_SCALE_JUMPS_SQL),
    (cleaning.repair_scale_jumps, cleaning.REPAIR_SCALE_JUMPS_SQL),
    (cleaning.prune_zero_volume, cleaning.PRUNE_ZERO_VOLUME_SQL),
    (cleaning.prune_stale_instruments, cleaning.PRUNE_STALE_INSTRUMENTS_SQL),
    (cleaning.prune_flat_price, cleaning.PRUNE_FLAT_PRICE_SQL),
    (cleaning.prune_unclaimed, cleaning.PRUNE_UNCLAIMED_SQL),
    (cleaning.removal_audit, cleaning.REMOVAL_AUDIT_SQL),
    (cleaning.curate_store, cleaning.CURATE_STORE_SQL),
    (portfolio.portfolio_returns, portfolio.PORTFOLIO_RETURNS_SQL),
    (storage.export_instrument_csv, storage.EXPORT_INSTRUMENT_CSV_SQL),
    (instruments.parse_fund_house_page, instruments.PARSE_FUND_HOUSE_PAGE_SQL),
    (instruments.parse_fund_scheme_listing, instruments.PARSE_FUND_SCHEME_LISTING_SQL),
    (instruments.parse_nse_equity_listing, instruments.PARSE_NSE_EQUITY_LISTING_SQL),
    (instruments.parse_bse_scrip_listing, instruments.PARSE_BSE_SCRIP_LISTING_SQL),
    (instruments.parse_bse_listof_scrips, instruments.PARSE_BSE_LISTOF_SCRIPS_SQL),
    (instruments.bse_daily_instruments, instruments.BSE_DAILY_INSTRUMENTS_SQL),
    (instruments.transliterate_listing_names, instruments.TRANSLITERATE_LISTING_NAMES_SQL),
    (instruments.prefer_series, instruments.PREFER_SERIES_SQL),
    (instruments.merge_bse_instruments, instruments.MERGE_BSE_INSTRUMENTS_SQL),
    (instruments.bse_code_union, instruments.BSE_CODE_UNION_SQL),
    (instruments.tag_fno_instruments, instruments.TAG_FNO_INSTRUMENTS_SQL),
    (instruments.refresh_instrument_master, instruments.REFRESH_INSTRUMENT_MASTER_SQL),
    (instruments.master_from_listing_files, instruments.MASTER_FROM_LISTING_FILES_SQL),
    (portfolio.portfolio_value_by_day, portfolio.PORTFOLIO_VALUE_BY_DAY_SQL),
    (feeds.parse_index_feed, feeds.PARSE_INDEX_FEED_SQL),
    (feeds.parse_fund_nav_feed, feeds.PARSE_FUND_NAV_FEED_SQL),
    (feeds.fund_nav_rejects, feeds.FUND_NAV_REJECTS_SQL),
    (feeds.parse_nse_daily_feed, feeds.PARSE_NSE_DAILY_FEED_SQL),
    (feeds.parse_bse_daily_feed, feeds.PARSE_BSE_DAILY_FEED_SQL),
    (feeds.parse_offset_feed, feeds.PARSE_OFFSET_FEED_SQL),
    (feeds.keep_known_fund_codes, feeds.KEEP_KNOWN_FUND_CODES_SQL),
    (feeds.normalise_increment, feeds.NORMALISE_INCREMENT_SQL),
    (feeds.daily_ingest_batch, feeds.DAILY_INGEST_BATCH_SQL),
    (portfolio.parse_watchlist_trades, portfolio.PARSE_WATCHLIST_TRADES_SQL),
    (portfolio.parse_icici_trades, portfolio.PARSE_ICICI_TRADES_SQL),
    (portfolio.parse_upstox_trades, portfolio.PARSE_UPSTOX_TRADES_SQL),
    (portfolio.consolidate_portfolio, portfolio.CONSOLIDATE_PORTFOLIO_SQL),
    (portfolio.resolve_trade_isin, portfolio.RESOLVE_TRADE_ISIN_SQL),
    (portfolio.resolve_trade_code, portfolio.RESOLVE_TRADE_CODE_SQL),
    (portfolio.default_zero_price, portfolio.DEFAULT_ZERO_PRICE_SQL),
    (portfolio.fifo_lot_returns, portfolio.FIFO_LOT_RETURNS_SQL),
    (portfolio.fifo_lot_returns_halt, portfolio.FIFO_LOT_RETURNS_HALT_SQL),
    (portfolio.fifo_uncovered_sales, portfolio.FIFO_UNCOVERED_SALES_SQL),
    (portfolio.open_lots, portfolio.OPEN_LOTS_SQL),
    (portfolio.positions, portfolio.POSITIONS_SQL),
    (storage.export_canonical_csv, storage.EXPORT_CANONICAL_CSV_SQL),
    (storage.typed_canonical_scan, storage.TYPED_CANONICAL_SCAN_SQL),
]

FOLDERS = ["sf0.01", "odd"]

# sf0.01 has no fund NAV jumps; the larger tables do.
JUMP_CASES = [
    (cleaning.detect_scale_jumps, cleaning.DETECT_SCALE_JUMPS_SQL),
    (cleaning.repair_scale_jumps, cleaning.REPAIR_SCALE_JUMPS_SQL),
    (cleaning.curate_store, cleaning.CURATE_STORE_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("job,sql", JUMP_CASES, ids=[c[0].__name__ for c in JUMP_CASES])
def test_scale_jobs_at_larger_scale(spark, job, sql):
    data_dir = os.path.join(data_root(), "sf0.1")
    con = duck(data_dir)
    assert con.sql(f"SELECT count(*) FROM ({cleaning.DETECT_SCALE_JUMPS_SQL})").fetchall()[0][0] > 0
    assert_same(job(spark, data_dir), con, sql)
