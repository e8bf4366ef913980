"""Runnable jobs over a warehouse folder.

Each function takes a session and the folder holding the tables (see
:mod:`safra.tables`) and returns the job's result as a DataFrame. Parameters
default to the values the dashboard and reports use; writing jobs put their
tables in a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from safra import tables
from safra.operators import aggregates, anomalies, cleaning, distribution, filters, history, market, rankings, regimes, regional, spikes, towns, trades, trends
from safra.sources import raw_json

# Report date of the trailing-year figures and forecasts.
AS_OF = dt.date(2026, 12, 31)
# Dashboard filter values.
SEARCH_TERM = "sul|soja"
MEMBER_PRODUCTS = ["soja", "milho"]
MEMBER_REGIONS = ["SERRA AZULINA - MT"]
PERIOD = (dt.date(2024, 1, 1), dt.date(2024, 6, 30))
HISTOGRAM_PRODUCT = "soja"


def _q(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.quotes(spark, base_dir)


# ---- quote table scans and filters -------------------------------------------------------------

def read_quotes(spark, base_dir, positive_only: bool = False):
    q = _q(spark, base_dir)
    return filters.positive_prices(q) if positive_only else q


def valid_quotes(spark, base_dir, require_date: bool = True):
    return filters.valid_quotes(_q(spark, base_dir), require_date)


def trailing_year(spark, base_dir, as_of=AS_OF):
    return filters.trailing_year(_q(spark, base_dir), as_of)


def search_quotes(spark, base_dir, term: str = SEARCH_TERM, literal: bool = False):
    return filters.search_quotes(_q(spark, base_dir), term, literal)


def filter_members(spark, base_dir, products=tuple(MEMBER_PRODUCTS), regions=tuple(MEMBER_REGIONS)):
    return filters.filter_members(_q(spark, base_dir), products, regions)


def filter_period(spark, base_dir, date_from=PERIOD[0], date_to=PERIOD[1]):
    return filters.filter_period(_q(spark, base_dir), date_from, date_to)


def dashboard_filter(spark, base_dir, term: str = SEARCH_TERM, products=tuple(MEMBER_PRODUCTS),
                     regions=tuple(MEMBER_REGIONS), date_from=PERIOD[0], date_to=PERIOD[1]):
    return filters.dashboard_filter(_q(spark, base_dir), term, False, products, regions, date_from, date_to)


def filter_domains(spark, base_dir):
    return filters.filter_domains(_q(spark, base_dir))


# ---- aggregates --------------------------------------------------------------------------------

def monthly_average(spark, base_dir):
    return aggregates.monthly_average(_q(spark, base_dir))


def monthly_price_change(spark, base_dir):
    return trends.monthly_price_change(_q(spark, base_dir))


def product_activity(spark, base_dir, as_of=AS_OF):
    return aggregates.product_activity(_q(spark, base_dir), as_of)


def approx_product_activity(spark, base_dir, as_of=AS_OF):
    return aggregates.approx_product_activity(_q(spark, base_dir), as_of)


def top_products(spark, base_dir, as_of=AS_OF, k: int = 5):
    return aggregates.top_products(_q(spark, base_dir), as_of, k)


def product_sigma(spark, base_dir):
    return aggregates.product_sigma(_q(spark, base_dir))


def sigma_anomalies(spark, base_dir):
    return anomalies.sigma_anomalies(_q(spark, base_dir))


def describe_prices(spark, base_dir):
    return aggregates.describe_prices(_q(spark, base_dir))


def headline_metrics(spark, base_dir):
    return aggregates.headline_metrics(_q(spark, base_dir))


def price_vs_volume(spark, base_dir):
    return aggregates.price_vs_volume(_q(spark, base_dir))


def approx_regional_median(spark, base_dir):
    return aggregates.approx_regional_median(_q(spark, base_dir))


def price_summary(spark, base_dir):
    return aggregates.price_summary(tables.processed_snapshots(spark, base_dir))


# ---- distributions -----------------------------------------------------------------------------

def iqr_fences(spark, base_dir):
    return distribution.iqr_fences(_q(spark, base_dir))


def iqr_outliers(spark, base_dir):
    return distribution.iqr_outliers(_q(spark, base_dir))


def approx_iqr_fences(spark, base_dir):
    return distribution.approx_iqr_fences(_q(spark, base_dir))


def box_stats_by_product(spark, base_dir):
    return distribution.box_stats_by_product(_q(spark, base_dir))


def box_stats_by_region(spark, base_dir):
    return distribution.box_stats(rankings.busiest_region_quotes(_q(spark, base_dir)), ["region", "product"])


def price_histogram(spark, base_dir, product: str = HISTOGRAM_PRODUCT, bins: int = 30):
    return distribution.price_histogram(_q(spark, base_dir), product, bins)


def adaptive_histogram(spark, base_dir):
    return distribution.adaptive_histogram(_q(spark, base_dir))


def iterative_sigma_clipping(spark, base_dir):
    return distribution.iterative_sigma_clipping(_q(spark, base_dir))


def late_arrival_profile(spark, base_dir):
    return distribution.late_arrival_profile(_q(spark, base_dir))


# ---- rankings and series -----------------------------------------------------------------------

def top_regions_by_count(spark, base_dir):
    return rankings.top_regions_by_count(_q(spark, base_dir))


def top_regions_by_price(spark, base_dir):
    return rankings.top_regions_by_price(_q(spark, base_dir))


def busiest_region_quotes(spark, base_dir):
    return rankings.busiest_region_quotes(_q(spark, base_dir))


def price_series(spark, base_dir):
    return rankings.price_series(_q(spark, base_dir))


# ---- trends ------------------------------------------------------------------------------------

def moving_average_3m(spark, base_dir):
    return trends.moving_average_3m(_q(spark, base_dir))


def seasonality_by_month(spark, base_dir):
    return trends.seasonality_by_month(_q(spark, base_dir))


def lagged_product_correlation(spark, base_dir):
    return trends.lagged_product_correlation(_q(spark, base_dir))


def monthly_coverage_gaps(spark, base_dir):
    return trends.monthly_coverage_gaps(_q(spark, base_dir))


def product_price_trend(spark, base_dir):
    return trends.product_price_trend(_q(spark, base_dir))


def seasonal_price_forecast(spark, base_dir, as_of=AS_OF):
    return trends.seasonal_price_forecast(_q(spark, base_dir), as_of)


# ---- regions -----------------------------------------------------------------------------------

def split_regions(spark, base_dir):
    return regional.split_regions(_q(spark, base_dir))


def assign_macro_regions(spark, base_dir):
    return regional.assign_macro_regions(tables.region_dim(spark, base_dir))


def same_day_regional_spread(spark, base_dir):
    return regional.same_day_regional_spread(_q(spark, base_dir))


def macro_region_price_gap(spark, base_dir):
    return regional.macro_region_price_gap(_q(spark, base_dir))


# ---- raw records and cleaning ------------------------------------------------------------------

def _raw(spark, base_dir):
    return tables.raw_quotes(spark, base_dir)


def read_raw_json(spark, base_dir):
    return raw_json.read_raw_json(_raw(spark, base_dir))


def clean_prices(spark, base_dir):
    return cleaning.clean_prices(_raw(spark, base_dir))


def infer_units(spark, base_dir):
    return cleaning.infer_units(_raw(spark, base_dir))


def clean_dates(spark, base_dir):
    return cleaning.clean_dates(_raw(spark, base_dir))


def clean_regions(spark, base_dir):
    return cleaning.clean_regions(_raw(spark, base_dir))


def clean_products(spark, base_dir):
    return cleaning.clean_products(_raw(spark, base_dir))


def drop_missing_prices(spark, base_dir):
    return cleaning.drop_missing_prices(_raw(spark, base_dir))


def dedup_quotes(spark, base_dir):
    return cleaning.dedup_quotes(_raw(spark, base_dir))


def clean_quotes(spark, base_dir):
    return cleaning.clean_quotes(_raw(spark, base_dir))


def cleaning_audit(spark, base_dir):
    """Counts per landed file, written beside the cleaned quotes they belong to."""
    from safra.session import new_run_dir
    out = new_run_dir(spark, "cleaning_audit")
    cleaning.clean_quotes(_raw(spark, base_dir)).write.parquet(f"{out}/clean_quotes")
    cleaning.cleaning_audit(_raw(spark, base_dir), spark.read.parquet(f"{out}/clean_quotes")).write.parquet(f"{out}/cleaning_audit")
    return spark.read.parquet(f"{out}/cleaning_audit")


def coerce_types(spark, base_dir):
    return cleaning.coerce_types(_raw(spark, base_dir))


def quarantine_raw_records(spark, base_dir):
    """Rejected raw records, written to their own table and read back."""
    from safra.session import new_run_dir
    path = new_run_dir(spark, "quarantine_raw_records") + "/quarantine"
    cleaning.quarantine_raw_records(_raw(spark, base_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---- snapshots, curated files and the warehouse ------------------------------------------------

# Run stamp and load time of the writing jobs (parameters; fixed so reruns compare equal).
RUN_STAMP = "20270101_000000"
LOAD_TIME = dt.datetime(2027, 1, 1, 0, 0, 0)


def _snaps(spark, base_dir):
    return tables.processed_snapshots(spark, base_dir)


def read_latest_snapshot(spark, base_dir):
    from safra.sources.snapshots import latest_snapshot
    return latest_snapshot(_snaps(spark, base_dir))


def snapshot_diff(spark, base_dir):
    from safra.operators.warehouse import snapshot_diff as diff
    return diff(_snaps(spark, base_dir))


def union_batches(spark, base_dir):
    from safra.operators.warehouse import union_batches as union
    return union(_q(spark, base_dir), _snaps(spark, base_dir))


def format_report(spark, base_dir):
    from safra.operators.reports import format_summary
    return format_summary(aggregates.price_summary(_snaps(spark, base_dir)))


def read_first_available(spark, base_dir):
    from safra.sources.first_available import read_first_available as first
    return first(spark, base_dir)


def write_snapshot(spark, base_dir, snapshot_id: str = RUN_STAMP):
    from safra.session import new_run_dir
    from safra.sources.snapshots import read_snapshot, write_snapshot as publish
    root = new_run_dir(spark, "write_snapshot")
    clean = cleaning.clean_quotes(_raw(spark, base_dir)).drop("file_name", "file_pos")
    if not publish(clean, root, snapshot_id):
        return spark.createDataFrame([], "snapshot_id string, " + _SNAPSHOT_DDL)
    return read_snapshot(spark, root, snapshot_id)


_SNAPSHOT_DDL = ("product string, region string, ref_date date, price decimal(12,2), unit string, "
                 "collected_at timestamp_ntz")


def write_summary_csv(spark, base_dir):
    from safra.session import new_run_dir
    from safra.sources.summary_csv import read_summary_csv as read_back, write_summary_csv as write
    path = new_run_dir(spark, "write_summary_csv") + "/price_summary"
    write(aggregates.price_summary(_snaps(spark, base_dir)), path)
    return read_back(spark, path)


def read_summary_csv(spark, base_dir):
    return write_summary_csv(spark, base_dir)


def write_partitioned_lake(spark, base_dir):
    from safra.session import new_run_dir
    from safra.sources.lake import lake_partition_counts, write_partitioned_lake as write
    path = new_run_dir(spark, "write_partitioned_lake") + "/quotes_lake"
    write(_q(spark, base_dir), path)
    return lake_partition_counts(spark, path)


def raw_to_curated(spark, base_dir, snapshot_id: str = RUN_STAMP):
    from safra.plans.curation import raw_to_curated as run
    from safra.session import new_run_dir
    return run(_raw(spark, base_dir), new_run_dir(spark, "raw_to_curated"), snapshot_id)


def _warehouse(spark, base_dir, job, folder=None):
    """The tables of ``base_dir``, read in place, with what jobs add to them kept in ``folder`` (default: a new one)."""
    from safra.session import new_run_dir
    from safra.sources.warehouse import Warehouse
    return Warehouse(spark, folder or new_run_dir(spark, job), base={
        "quotes": _q(spark, base_dir), "commodity_dim": tables.commodity_dim(spark, base_dir),
        "region_dim": tables.region_dim(spark, base_dir)})


def append_new_quotes(spark, base_dir, warehouse=None):
    from safra.plans.warehouse_load import append_quotes
    from safra.sources.snapshots import latest_snapshot
    w = _warehouse(spark, base_dir, "append_new_quotes", warehouse)
    return append_quotes(w, latest_snapshot(_snaps(spark, base_dir)))


def build_product_dim(spark, base_dir):
    from safra.operators.warehouse import build_product_dim as build
    return build(_snaps(spark, base_dir), tables.commodity_dim(spark, base_dir))


def build_region_dim(spark, base_dir):
    from safra.operators.warehouse import build_region_dim as build
    return build(_snaps(spark, base_dir), tables.region_dim(spark, base_dir))


def build_price_fact(spark, base_dir, source: str = "boletim", loaded_at=LOAD_TIME):
    """The fact rows of the latest snapshot; its undated rows are written to a table of their own instead."""
    from safra.operators.warehouse import build_product_dim as products, build_region_dim as regions, price_fact, undated_rows
    from safra.session import new_run_dir
    from safra.sources.snapshots import latest_snapshot
    snaps = _snaps(spark, base_dir)
    pdim = products(snaps, tables.commodity_dim(spark, base_dir))
    rdim = regions(snaps, tables.region_dim(spark, base_dir))
    undated_rows(latest_snapshot(snaps)).write.parquet(f"{new_run_dir(spark, 'build_price_fact')}/undated_rows")
    return price_fact(latest_snapshot(snaps), pdim, rdim, source, loaded_at)


def refresh_fact_and_summary(spark, base_dir, updated_at=LOAD_TIME, warehouse=None):
    from safra.plans.warehouse_load import extend_dimensions, refresh_fact_and_summary as refresh
    from safra.sources.snapshots import latest_snapshot
    w = _warehouse(spark, base_dir, "refresh_fact_and_summary", warehouse)
    snapshot = latest_snapshot(_snaps(spark, base_dir))
    extend_dimensions(w, snapshot)
    return refresh(w, snapshot, loaded_at=updated_at, updated_at=updated_at)


def load_warehouse(spark, base_dir, loaded_at=LOAD_TIME, warehouse=None):
    from safra.plans.warehouse_load import load_warehouse as load
    w = _warehouse(spark, base_dir, "load_warehouse", warehouse)
    return load(w, _snaps(spark, base_dir), loaded_at=loaded_at)


def check_constraints(spark, base_dir):
    from safra.operators.warehouse import check_constraints as check
    from safra.session import new_run_dir
    path = new_run_dir(spark, "check_constraints") + "/constraint_violations"
    check(_q(spark, base_dir), tables.commodity_dim(spark, base_dir),
          tables.region_dim(spark, base_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def end_to_end_refresh(spark, base_dir, snapshot_id: str = RUN_STAMP, loaded_at=LOAD_TIME, warehouse=None):
    from safra.plans.end_to_end import end_to_end_refresh as run
    w = _warehouse(spark, base_dir, "end_to_end_refresh", warehouse)
    return run(_raw(spark, base_dir), w, snapshot_id, loaded_at)


# ---- crawled pages -----------------------------------------------------------------------------

def _pages(spark, base_dir):
    return tables.fetched_pages(spark, base_dir)


def decode_pages(spark, base_dir):
    from safra.sources.pages import decode_pages as decode
    return decode(_pages(spark, base_dir))


def discover_links(spark, base_dir):
    from safra.operators import pages
    return pages.discover_links(pages.page_elements(_pages(spark, base_dir))).drop("fetched_at")


def route_links(spark, base_dir):
    from safra.operators import pages
    return pages.route_links(pages.discover_links(pages.page_elements(_pages(spark, base_dir))))


def select_price_tables(spark, base_dir):
    from safra.operators import pages
    elements = pages.page_elements(_pages(spark, base_dir))
    routes = pages.route_links(pages.discover_links(elements))
    return pages.select_price_tables(elements, routes).drop("t")


def expand_table_headers(spark, base_dir):
    from safra.operators import pages
    return pages.expand_table_headers(pages.page_elements(_pages(spark, base_dir)))


def extract_price_rows(spark, base_dir):
    from safra.operators import pages
    elements = pages.page_elements(_pages(spark, base_dir))
    routes = pages.route_links(pages.discover_links(elements))
    return pages.extract_price_rows(pages.select_price_tables(elements, routes))


def pages_to_raw(spark, base_dir, run_at=LOAD_TIME):
    from safra.plans.scraping import pages_to_raw as run
    from safra.session import new_run_dir
    rows, _ = run(_pages(spark, base_dir), new_run_dir(spark, "pages_to_raw"), run_at)
    return rows


def write_raw_json(spark, base_dir, run_at=LOAD_TIME):
    from safra.plans.scraping import pages_to_raw as run
    from safra.session import new_run_dir
    from safra.sources.raw_json import read_landed_records
    _, path = run(_pages(spark, base_dir), new_run_dir(spark, "write_raw_json"), run_at)
    return read_landed_records(spark, path)


def crawl_to_curated(spark, base_dir, run_at=LOAD_TIME):
    from safra.plans.end_to_end import crawl_to_curated as run
    from safra.session import new_run_dir
    return run(_pages(spark, base_dir), new_run_dir(spark, "crawl_to_curated"), run_at)


def unfetched_links(spark, base_dir):
    from safra.operators import pages
    return pages.unfetched_links(_pages(spark, base_dir))


def latest_page_versions(spark, base_dir):
    from safra.operators import pages
    return pages.latest_page_versions(_pages(spark, base_dir))


# ---- report jobs -------------------------------------------------------------------------------

def dashboard_views(spark, base_dir, term=SEARCH_TERM, products=tuple(MEMBER_PRODUCTS), regions=tuple(MEMBER_REGIONS), date_from=PERIOD[0], date_to=PERIOD[1]):
    """All chart tables of the filtered quotes, the headline figures of all quotes, and the dashboard's data table."""
    from safra.plans.reporting import dashboard_views as run
    from safra.session import new_run_dir
    chosen = {"term": term, "products": products, "regions": regions, "date_from": date_from, "date_to": date_to}
    table = dashboard_table(spark, base_dir, **chosen)
    return run(_q(spark, base_dir), new_run_dir(spark, "dashboard_views"), **chosen, more={"dashboard_table": table}, summary=aggregates.price_summary(_snaps(spark, base_dir)))


def dashboard_table(spark, base_dir, term=SEARCH_TERM, products=tuple(MEMBER_PRODUCTS), regions=tuple(MEMBER_REGIONS), date_from=PERIOD[0], date_to=PERIOD[1]):
    from safra.plans.reporting import dashboard_table as run
    return run(_q(spark, base_dir), aggregates.price_summary(_snaps(spark, base_dir)), term, products, regions, date_from, date_to)


def exploratory_report(spark, base_dir):
    from safra.plans.reporting import exploratory_report as run
    from safra.session import new_run_dir
    from safra.sources.first_available import read_first_available as first
    return run(first(spark, base_dir, with_ids=True), new_run_dir(spark, "exploratory_report"))


# ---- market monitoring -------------------------------------------------------------------------

def price_volatility(spark, base_dir):
    return trends.price_volatility(_q(spark, base_dir))


def stale_regions(spark, base_dir, as_of=AS_OF, max_days: int = 90):
    return regional.stale_regions(_q(spark, base_dir), as_of, max_days)


def regional_price_rank(spark, base_dir):
    return regional.regional_price_rank(_q(spark, base_dir))


# ---- markets and history ------------------------------------------------------------------------

def price_volume_points(spark, base_dir):
    return market.price_volume_points(tables.read_table(spark, base_dir, "traded_prices"), tables.commodity_dim(spark, base_dir))


def volume_weighted_prices(spark, base_dir):
    return market.volume_weighted_prices(tables.read_table(spark, base_dir, "traded_prices"), tables.commodity_dim(spark, base_dir),
                                         tables.region_dim(spark, base_dir))


def matched_region_index(spark, base_dir):
    return market.matched_region_index(_q(spark, base_dir))


def forecast_backtest(spark, base_dir, years=(2024, 2025, 2026)):
    return trends.forecast_backtest(_q(spark, base_dir), years)


def conform_quotes(spark, base_dir):
    from safra.operators.conform import conform_quotes as conform
    return conform(_q(spark, base_dir), tables.commodity_dim(spark, base_dir), tables.region_dim(spark, base_dir))


def state_arbitrage(spark, base_dir):
    return market.state_arbitrage(_q(spark, base_dir))


def snapshot_history(spark, base_dir):
    return history.snapshot_history(tables.processed_snapshots(spark, base_dir))


def reconcile_layers(spark, base_dir):
    return history.reconcile_layers(cleaning.clean_quotes(tables.raw_quotes(spark, base_dir)), tables.processed_snapshots(spark, base_dir), _q(spark, base_dir))


# ---- bulletins, scans and trades ----------------------------------------------------------------

# Periods of the quantile report.
QUANTILE_PERIODS = [(dt.date(2019, 1, 1), dt.date(2026, 12, 31)), (dt.date(2024, 1, 1), dt.date(2024, 12, 31)), (dt.date(2024, 2, 10), dt.date(2024, 3, 20))]


def trade_bulletin_price(spark, base_dir):
    return trades.trade_bulletin_price(tables.read_table(spark, base_dir, "traded_prices"), _q(spark, base_dir), tables.commodity_dim(spark, base_dir), tables.region_dim(spark, base_dir))


def match_misread_towns(spark, base_dir):
    return towns.match_misread_towns(tables.read_table(spark, base_dir, "scanned_quotes"), tables.region_dim(spark, base_dir))


def price_spike_spread(spark, base_dir, days: int = 14):
    return spikes.price_spike_spread(_q(spark, base_dir), days)


def price_regimes(spark, base_dir):
    return regimes.price_regimes(_q(spark, base_dir))


def rolling_median_outliers(spark, base_dir, days: int = 30):
    return regimes.rolling_median_outliers(_q(spark, base_dir), days)


def period_price_quantiles(spark, base_dir, periods=tuple(QUANTILE_PERIODS)):
    """Store daily summaries of all quotes, then answer the periods from these."""
    from safra.session import new_run_dir
    from safra.sources import daily_quantiles
    path = f"{new_run_dir(spark, 'period_price_quantiles')}/daily_summaries"
    daily_quantiles.store_daily_summaries(_q(spark, base_dir), path)
    return daily_quantiles.period_price_quantiles(daily_quantiles.read_daily_summaries(spark, path), periods)


def dashboard_totals(spark, base_dir):
    return aggregates.dashboard_totals(_q(spark, base_dir))


# ---- reports without quotes, landed files -------------------------------------------------------

def dashboard_from_summary(spark, base_dir):
    from safra.plans.reporting import dashboard_from_summary as run
    return run(aggregates.price_summary(_snaps(spark, base_dir)))


def trade_report(spark, base_dir):
    from safra.plans.reporting import trade_report as run
    from safra.session import new_run_dir
    return run(tables.read_table(spark, base_dir, "traded_prices"), tables.commodity_dim(spark, base_dir), new_run_dir(spark, "trade_report"))


def curate_landed_files(spark, base_dir, snapshot_id: str = RUN_STAMP):
    """Here ``base_dir`` is the folder of landed JSON files itself, not a folder of tables."""
    from safra.plans.curation import curate_landed_files as run
    from safra.session import new_run_dir
    return run(spark, base_dir, new_run_dir(spark, "curate_landed_files"), snapshot_id)
