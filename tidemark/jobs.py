"""Job entry points: each takes a session and the folder holding the input tables.

``tables_dir`` holds one Parquet table per name (``listening_logs.parquet``,
``raw_orders.parquet`` and so on). Each job builds its DataFrame lazily and returns it;
jobs that must write (the warehouse load, the issue log, streams) write under the shared
checkpoint folder of the session and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import matching
from tidemark.plans import estimates, forecasting, listeners, music, quality, retail, warehouse
from tidemark.session import work_dir
from tidemark.sources.landing import (
    RAW_TABLES,
    read_music,
    read_raw,
    read_raw_bundle,
    read_table,
    table_path,
)


def _m(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return read_music(spark, tables_dir)


# Music reports ---------------------------------------------------------------------------

def monthly_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return music.monthly_listens(_m(spark, tables_dir))


def monthly_listens_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return music.monthly_listens_by_region(_m(spark, tables_dir))


def genre_region_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return music.genre_region_listens(_m(spark, tables_dir))


def genre_monthly_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return music.genre_monthly_listens(_m(spark, tables_dir))


def song_listen_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return music.song_listen_counts(_m(spark, tables_dir))


def song_listen_quintiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return music.song_listen_quintiles(_m(spark, tables_dir))


def top_rock_album(spark: SparkSession, tables_dir: str) -> DataFrame:
    return music.top_rock_album(_m(spark, tables_dir))


def top_album_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return music.top_album_per_genre(_m(spark, tables_dir))


def top_hit_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return music.top_hit_artist(_m(spark, tables_dir))


def hit_songs_per_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return music.hit_songs_per_artist(_m(spark, tables_dir))


def top_collab_album(spark: SparkSession, tables_dir: str) -> DataFrame:
    return music.top_collab_album(_m(spark, tables_dir))


def collab_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return music.collab_songs(_m(spark, tables_dir))


def album_collab_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return music.album_collab_counts(_m(spark, tables_dir))


def region_top_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return music.region_top_songs(_m(spark, tables_dir))


def unplayed_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return music.unplayed_songs(_m(spark, tables_dir))


def weekly_song_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return music.weekly_song_charts(_m(spark, tables_dir))


# Listener analyses ---------------------------------------------------------------------------

def unify_listener_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every play once, under the final id of its listener."""
    return listeners.unify_plays(read_table(spark, tables_dir, "user_plays"),
                                 read_table(spark, tables_dir, "user_links"))


def listening_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listeners.listening_sessions(unify_listener_log(spark, tables_dir))


def active_listeners_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listeners.active_listeners_by_region(unify_listener_log(spark, tables_dir))


def artist_payout_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly artist shares by all plays together and by what each listener played."""
    return listeners.artist_payout_shares(unify_listener_log(spark, tables_dir), *(
        read_table(spark, tables_dir, name) for name in ("songs", "albums", "artists")))


def recommend_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten new songs per listener, learned from the plays before the last three months."""
    return listeners.recommend_songs(unify_listener_log(spark, tables_dir),
                                     read_table(spark, tables_dir, "songs"))


# Retail cleaning ---------------------------------------------------------------------------

def _raw(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return read_raw_bundle(spark, tables_dir)


def _cleaned(spark: SparkSession, tables_dir: str):
    return quality.clean_bundle(_raw(spark, tables_dir))


def clean_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.clean_customers(read_raw(spark, tables_dir, "customers"))[0]


def clean_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.clean_products(read_raw(spark, tables_dir, "products"))[0]


def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cleaned(spark, tables_dir)[0]["orders"]


def clean_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cleaned(spark, tables_dir)[0]["payments"]


def clean_site_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cleaned(spark, tables_dir)[0]["events"]


def dq_issue_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The issue log of the cleaning run that loaded the warehouse."""
    return warehouse.read_staged_issues(spark, loaded_warehouse(spark, tables_dir)[1])


def dq_issue_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.issue_summary(dq_issue_log(spark, tables_dir))


def check_star_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constraint violations of the cleaned tables staged by the loading run."""
    cleaned = warehouse.read_staged_clean(spark, loaded_warehouse(spark, tables_dir)[1])
    return warehouse.check_star_constraints(warehouse.by_table(cleaned))


# Retail reports over the warehouse a full refresh loads -------------------------------------

# Session setting that names a lasting warehouse folder.
WAREHOUSE_SETTING = "spark.tidemark.warehouse"

_LOADED: dict[tuple, tuple[str, str]] = {}


def _lasting_warehouse(spark: SparkSession) -> tuple[str, str] | None:
    """Warehouse and run folder in the place the session names, if it names one."""
    place = spark.conf.get(WAREHOUSE_SETTING, None)
    return (place, f"{place}/staging") if place else None


def _fingerprint(spark: SparkSession, tables_dir: str) -> tuple:
    """Size and modification time of every file of the five raw tables."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in RAW_TABLES.values():
        path = jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(out))


def loaded_warehouse(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """Warehouse folder and run folder of a full refresh from ``tables_dir``.

    The load runs once per input state (file sizes and times) in this process; later
    reports over the same inputs read the loaded tables instead of cleaning again.
    Where the session names a lasting warehouse, reports read what was last loaded there.
    """
    lasting = _lasting_warehouse(spark)
    if lasting:
        if not warehouse.table_exists(spark, f"{lasting[0]}/load_counts"):
            retail_etl_full_refresh(spark, tables_dir)
        return lasting
    key = (tables_dir, _fingerprint(spark, tables_dir))
    found = _LOADED.get(key)
    if found is None or not warehouse.table_exists(spark, f"{found[0]}/fact_events"):
        found = (work_dir(spark, "warehouse"), work_dir(spark, "etl-run"))
        warehouse.run_etl(spark, _raw(spark, tables_dir), *found)
        _LOADED[key] = found
    return found


def _w(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return warehouse.read_warehouse(spark, loaded_warehouse(spark, tables_dir)[0])


def top_customers_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.top_customers_by_spend(_w(spark, tables_dir))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.monthly_revenue(_w(spark, tables_dir))


def monthly_revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.monthly_revenue_by_category(_w(spark, tables_dir))


def top_products_by_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.top_products_by_orders(_w(spark, tables_dir))


def top_buyers_last_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.top_buyers_last_activity(_w(spark, tables_dir))


def customers_without_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.customers_without_orders(_w(spark, tables_dir))


def latest_event_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.latest_event_per_customer(_w(spark, tables_dir))


def payment_order_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.payment_order_reconciliation(_w(spark, tables_dir))


def order_status_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.order_status_by_month(_w(spark, tables_dir))


def customer_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.customer_activity_summary(_w(spark, tables_dir))


def event_type_counts_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.event_type_counts_by_month(_w(spark, tables_dir))


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.payment_method_mix(_w(spark, tables_dir))


def retail_report_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five standing reports from the loaded warehouse."""
    return retail.report_book(_w(spark, tables_dir))


def purchase_funnel_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.purchase_funnel_by_month(_w(spark, tables_dir))


def customer_first_order_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.customer_first_order_cohorts(_w(spark, tables_dir))


def order_last_touch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.order_last_touch(_w(spark, tables_dir))


# Warehouse load -----------------------------------------------------------------------------

def retail_etl_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the warehouse and return its table row counts.

    The load replaces the last one in the session's lasting warehouse, or goes to a fresh
    folder under the checkpoint root if there is none.
    """
    lasting = _lasting_warehouse(spark)
    if lasting:
        counts = warehouse.run_etl(spark, _raw(spark, tables_dir), *lasting)
        return warehouse.stage(counts, f"{lasting[0]}/load_counts")
    key = (tables_dir, _fingerprint(spark, tables_dir))
    target, run_dir = work_dir(spark, "warehouse"), work_dir(spark, "etl-run")
    counts = warehouse.run_etl(spark, _raw(spark, tables_dir), target, run_dir)
    _LOADED[key] = (target, run_dir)
    return counts


def strict_load(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Load the warehouse at ``target``, or raise ``ConstraintViolation`` and leave its tables alone."""
    return warehouse.run_etl(spark, _raw(spark, tables_dir), target, work_dir(spark, "etl-run"), strict=True)


def retail_etl_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The violations that stop a strict load (none if it loads)."""
    target = work_dir(spark, "warehouse")
    try:
        strict_load(spark, tables_dir, target)
    except warehouse.ConstraintViolation:
        pass
    return spark.read.schema(warehouse.VIOLATION_SCHEMA).parquet(
        warehouse.table_location(target, "violations"))


# Duplicate detection ------------------------------------------------------------------------

def dedup_homoglyph_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.dedup_homoglyph_names(read_table(spark, tables_dir, "raw_customers"))


def duplicate_product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.duplicate_pairs(read_table(spark, tables_dir, "raw_products"))


# Forecasting ---------------------------------------------------------------------------------

def regularize_monthly_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasting.regularize_monthly_listens(_m(spark, tables_dir))


def holt_winters_forecast_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasting.holt_winters_forecast_fixed(_m(spark, tables_dir))


def holt_winters_fit_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasting.holt_winters_fit_params(_m(spark, tables_dir))


def forecast_listens_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasting.forecast_listens_by_region(_m(spark, tables_dir))


def forecast_backtest_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasting.forecast_backtest_by_region(_m(spark, tables_dir))


def history_with_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasting.history_with_forecast(_m(spark, tables_dir))


def forecast_revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasting.forecast_revenue_by_category(
        retail.monthly_revenue_by_category(_w(spark, tables_dir)))


# Estimates -------------------------------------------------------------------------------------

def approx_listen_quintile_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_listen_quintile_threshold(_m(spark, tables_dir))


def approx_heavy_hitter_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_heavy_hitter_songs(_m(spark, tables_dir))


def approx_genre_region_listens_sampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_genre_region_listens_sampled(_m(spark, tables_dir))


def approx_song_listen_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_song_listen_quantiles(_m(spark, tables_dir))


def stage_json_handoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand the cleaned tables of a load over as JSON and check nothing was lost."""
    _, run_dir = loaded_warehouse(spark, tables_dir)
    cleaned = warehouse.read_staged_clean(spark, run_dir)
    return warehouse.json_handoff(spark, cleaned, work_dir(spark, "handoff"))


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, cleaned and loaded per source, and issues logged, for a full refresh."""
    target, run_dir = loaded_warehouse(spark, tables_dir)
    return warehouse.stage_row_counts(_raw(spark, tables_dir), run_dir, target)


def write_issue_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the issue log to a log folder (replacing what was there) and read it back."""
    path = work_dir(spark, "issue-log")
    warehouse.write_issue_log(dq_issue_log(spark, tables_dir), path)
    return warehouse.read_issue_log(spark, path)


def payment_settlement_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.payment_settlement_by_month(_w(spark, tables_dir))


def genre_share_by_region_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return music.genre_share_by_region_month(_m(spark, tables_dir))
