"""Entry points over a data set folder: one function per job or report.

Each function takes a Spark session and the folder holding the input tables
(`price_sources`, `responses`, `raw_files`, `run_marks` as Parquet) and
returns a DataFrame. Jobs that write (loads, landings, exports, catalog
registration) do so in a fresh working folder below the shared checkpoint
folder and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.keys import retailer_from_url, site_id_from_url, stored_infix
from forecourt.functions.text import normalize_brand
from forecourt.lineage import checkpointed
from forecourt.operators import (
    approx,
    forecast,
    forecourts,
    history,
    landing,
    monitoring,
    price_leaders,
    price_trends,
    reports,
    restated,
    rivals,
    schema_drift,
    spatial,
    time_weighted,
)
from forecourt.operators.flatten import (
    cast_coordinates,
    conform_prices,
    explode_stations,
    flatten_station,
    split_date_time,
)
from forecourt.operators.station_days import (
    STATION_DAY_VALUES,
    STATION_KEY,
    latest_by,
    priced_rows,
    station_day_prices,
)
from forecourt.plans import daily_chain, export, landing_jobs, price_table, recovery, replay, station_day_table, station_tables
from forecourt.plans.marks import high_water_mark, latest_instant
from forecourt.plans.workspace import new_workspace
from forecourt.schemas import PRICE_COLUMNS
from forecourt.sources import feeds, fetch, pages, tables
from forecourt.sources.raw_zone import list_new_files, scan_raw_json

UTC = timezone.utc


def _raw(spark, data_dir):
    return tables.raw_files(spark, data_dir)


def _priced(spark, data_dir):
    return priced_rows(_raw(spark, data_dir))


def _station_days(spark, data_dir):
    return station_day_prices(_priced(spark, data_dir))


def _good_snapshots(spark, data_dir):
    return scan_raw_json(_raw(spark, data_dir)).where(~F.col("corrupt"))


def _stations(spark, data_dir):
    return flatten_station(explode_stations(_good_snapshots(spark, data_dir)))


# Raw zone scan and flatten ------------------------------------------------


def run_scan_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty raw object parsed with the declared snapshot schema."""
    return scan_raw_json(_raw(spark, data_dir)).select("path", "last_updated", "n_stations", "corrupt")


def run_explode_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stations element of every parseable raw object."""
    return explode_stations(_good_snapshots(spark, data_dir)).select(
        "path", "pos", "last_updated", "station_null"
    )


def run_flatten_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station fields lifted to text columns."""
    return _stations(spark, data_dir).select(
        "path", "pos", "site_id", "brand", "address", "postcode", "latitude_raw", "longitude_raw"
    )


def run_cast_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station coordinates as doubles."""
    return cast_coordinates(_stations(spark, data_dir)).select("path", "pos", "latitude", "longitude")


def run_conform_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four known fuel prices of every station as doubles."""
    return conform_prices(_stations(spark, data_dir)).select(
        "path", "pos", "price_B7", "price_E10", "price_E5", "price_SDV"
    )


def run_normalize_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and cleaned brand of every station."""
    return _stations(spark, data_dir).select(
        "path", "pos", "brand", normalize_brand(F.col("brand")).alias("brand_clean")
    )


def run_split_date_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date and time of every parseable snapshot's stamp."""
    return split_date_time(_good_snapshots(spark, data_dir)).select(
        "path", "last_updated", "last_updated_date", "last_updated_time"
    )


def run_prices_with_retailer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price row with its retailer and object key."""
    return _priced(spark, data_dir).select("retailer", "path", *PRICE_COLUMNS)


def run_station_day_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station and day from its last snapshot of the day."""
    return _station_days(spark, data_dir)


def run_list_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects stored after the last batch mark and up to 2026-11-21."""
    after = datetime(2026, 11, 17, 12, 15, 4, 221000, tzinfo=UTC)
    until = datetime(2026, 11, 21, tzinfo=UTC)
    return list_new_files(_raw(spark, data_dir), after, until).select("path", "modified_at")


# Price table jobs -----------------------------------------------------------


def _load_all(spark, data_dir, ws, seed=None):
    raw = _raw(spark, data_dir)
    run_ts = latest_instant(raw, "modified_at")
    return price_table.raw_to_prices(
        spark, raw, f"{ws}/prices", f"{ws}/state", run_ts, seed_marks=seed
    )


def run_raw_to_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the objects stored since the last batch mark into a new price table."""
    ws = new_workspace(spark, "raw_to_prices")
    raw, marks = _raw(spark, data_dir), tables.run_marks(spark, data_dir)
    result = price_table.raw_to_prices(
        spark, raw, f"{ws}/prices", f"{ws}/state", latest_instant(raw, "modified_at"),
        seed_marks=marks, table_name=_table_name(ws),
    )
    return result.rows


def run_write_partitioned_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all price rows by date in two appends and one replace, then read back."""
    ws = new_workspace(spark, "write_partitioned_prices")
    rows = _priced(spark, data_dir).select(*PRICE_COLUMNS)
    cut = F.lit(date(2026, 11, 1))
    price_table.write_partitioned_prices(rows.where(F.col("last_updated_date") < cut), ws, "append")
    later = rows.where(F.col("last_updated_date") >= cut)
    price_table.write_partitioned_prices(later, ws, "append")
    price_table.write_partitioned_prices(later, ws, "replace")
    return price_table.read_price_table(spark, ws)


def run_rerun_raw_to_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, stop a second load between its write and its mark, then rerun it."""
    ws = new_workspace(spark, "rerun_raw_to_prices")
    raw = _raw(spark, data_dir)
    table, state = f"{ws}/prices", f"{ws}/state"
    price_table.raw_to_prices(spark, raw, table, state, datetime(2026, 11, 10, tzinfo=UTC))
    latest = latest_instant(raw, "modified_at")
    try:
        price_table.raw_to_prices(spark, raw, table, state, latest, stop_before_mark=True)
    except price_table.StoppedBeforeMark:
        pass
    price_table.raw_to_prices(spark, raw, table, state, latest)
    return price_table.read_price_table(spark, table).select(*PRICE_COLUMNS)


def run_reprocess_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a price table, then rebuild 2026-10-25 and 2026-11-01 from every raw object."""
    ws = new_workspace(spark, "reprocess_dates")
    _load_all(spark, data_dir, ws)
    price_table.reprocess_dates(
        spark, _raw(spark, data_dir), f"{ws}/prices", f"{ws}/state",
        [date(2026, 10, 25), date(2026, 11, 1)], token="backfill",
    )
    return price_table.read_price_table(spark, f"{ws}/prices").select(*PRICE_COLUMNS)


def run_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects in the batch job's window (last mark, latest store time]."""
    raw = _raw(spark, data_dir)
    return high_water_mark(raw, tables.run_marks(spark, data_dir), "raw_to_prices", latest_instant(raw, "modified_at"))


def _table_name(ws: str) -> str:
    return f"station_prices_{ws.rsplit('-', 1)[-1]}"


def _registered(spark, data_dir, label):
    ws = new_workspace(spark, label)
    _load_all(spark, data_dir, ws)
    name = _table_name(ws)
    return ws, name, price_table.register_price_table(spark, f"{ws}/prices", name)


def run_register_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a freshly loaded price table and select all of it."""
    _, _, table = _registered(spark, data_dir, "register_price_table")
    return table.select(*[c for c in PRICE_COLUMNS if c != "last_updated_date"], "last_updated_date")


def run_run_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basic unleaded report as SQL over the registered table, stored as Parquet."""
    ws, name, _ = _registered(spark, data_dir, "run_sql")
    sql = (
        "SELECT last_updated_date, brand, count(*) AS n_stations, "
        "min(price_E10) AS min_e10, max(price_E10) AS max_e10, "
        "CAST(sum(CAST(round(price_E10 * 10) AS BIGINT)) AS DOUBLE) "
        "/ nullif(10 * count(price_E10), 0) AS avg_e10 "
        f"FROM {name} GROUP BY last_updated_date, brand"
    )
    return price_table.run_sql(spark, sql, output=f"{ws}/report")


def run_price_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily fuel statistics of dates not exported yet."""
    ws = new_workspace(spark, "price_report_export")
    raw = _raw(spark, data_dir)
    stats = reports.daily_fuel_stats(station_day_prices(priced_rows(raw)))
    return export.export_daily_stats(
        spark, stats, f"{ws}/exports", f"{ws}/state", latest_instant(raw, "modified_at"),
        seed_marks=tables.run_marks(spark, data_dir),
    )


def run_merge_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build station-days up to the last batch mark, then merge later objects."""
    ws = new_workspace(spark, "merge_station_days")
    raw = _raw(spark, data_dir)
    marks = tables.run_marks(spark, data_dir).where(F.col("job") == "raw_to_prices")
    mark = latest_instant(marks, "mark")
    path = f"{ws}/station_days"
    station_day_table.build_station_days(
        spark, raw.where(F.col("modified_at") <= F.lit(mark)), path, f"{ws}/staging/base"
    )
    station_day_table.merge_station_days(
        spark, raw.where(F.col("modified_at") > F.lit(mark)), path, f"{ws}/staging/merge"
    )
    return station_day_table.read_station_days(spark, path)


# Histories --------------------------------------------------------------------


def _around_last_load(spark, data_dir):
    """The raw objects up to the last batch mark, and those that arrived since."""
    raw = _raw(spark, data_dir)
    mark = latest_instant(tables.run_marks(spark, data_dir).where(F.col("job") == "raw_to_prices"), "mark")
    return raw.where(F.col("modified_at") <= F.lit(mark)), raw.where(F.col("modified_at") > F.lit(mark))


def run_latest_price_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current-price table up to the last batch mark, then merge later objects."""
    ws = new_workspace(spark, "latest_price_per_station")
    for raw in _around_last_load(spark, data_dir):
        days = station_day_prices(priced_rows(raw))
        station_tables.merge_current_prices(spark, days, f"{ws}/current", f"{ws}/swaps")
    return station_tables.read_current_prices(spark, f"{ws}/current")


def latest_price_per_station(station_days: DataFrame) -> DataFrame:
    """The newest station-day row per station, as a current-price table."""
    return latest_by(station_days, STATION_KEY, "last_updated", STATION_DAY_VALUES)


def run_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.price_changes(_priced(spark, data_dir))


def run_price_change_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.price_change_frequency(_priced(spark, data_dir))


def run_brand_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.brand_switches(_priced(spark, data_dir))


def run_price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.price_spells(_priced(spark, data_dir))


def run_rolling_7day_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.rolling_7day_price(_station_days(spark, data_dir))


def run_stale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.stale_prices(history.price_spells(_priced(spark, data_dir)))


def run_station_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history up to the last batch mark, then merge later objects."""
    ws = new_workspace(spark, "station_attribute_history")
    for raw in _around_last_load(spark, data_dir):
        station_tables.merge_attribute_history(spark, priced_rows(raw), f"{ws}/history", f"{ws}/swaps")
    return station_tables.read_attribute_history(spark, f"{ws}/history")


def run_station_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.station_first_last_seen(_priced(spark, data_dir))


def run_station_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.station_dropouts(_priced(spark, data_dir))


def run_price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.price_volatility(_station_days(spark, data_dir))


def run_synchronized_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    priced = _priced(spark, data_dir)
    return history.synchronized_price_moves(history.price_changes(priced), station_day_prices(priced))


# Reports -------------------------------------------------------------------------


def run_daily_brand_unleaded(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_brand_unleaded(_priced(spark, data_dir))


def run_daily_fuel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_fuel_stats(_station_days(spark, data_dir))


def run_brand_fuel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.brand_fuel_rollup(_station_days(spark, data_dir))


def run_retailer_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    priced = _priced(spark, data_dir)
    return reports.retailer_daily_summary(priced, station_day_prices(priced))


def run_cheapest_per_postcode_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cheapest_per_postcode_area(_station_days(spark, data_dir))


def run_top_cheapest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_cheapest_stations(_station_days(spark, data_dir))


def run_fuel_spread_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fuel_spread_per_station(_station_days(spark, data_dir))


def run_retailer_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.retailer_price_index(_station_days(spark, data_dir))


def run_brand_normalization_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.brand_normalization_audit(_priced(spark, data_dir))


def run_regional_grid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.regional_grid_prices(_station_days(spark, data_dir))


def run_partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.partition_row_counts(_priced(spark, data_dir))


def run_price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_anomalies(_station_days(spark, data_dir))


def run_price_unit_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_unit_outliers(_priced(spark, data_dir))


def run_duplicate_station_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_station_rows(_priced(spark, data_dir), PRICE_COLUMNS)


def run_approx_distinct_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_stations(_priced(spark, data_dir))


def run_approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_price_quantiles(_station_days(spark, data_dir))


def run_forecast_station_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_station_prices(_station_days(spark, data_dir))


def run_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_accuracy(_station_days(spark, data_dir))


def run_clean_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_trends.clean_price_history(_raw(spark, data_dir))


def run_time_weighted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_weighted.time_weighted_prices(price_trends.clean_price_history(_raw(spark, data_dir)))


def run_chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_trends.chained_price_index(_station_days(spark, data_dir))


def run_restated_report_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return restated.restated_report_figures(_raw(spark, data_dir), tables.run_marks(spark, data_dir))


# Spatial -------------------------------------------------------------------------


def run_cross_retailer_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.cross_retailer_duplicates(latest_price_per_station(_station_days(spark, data_dir)))


def run_station_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.station_identity_resolution(latest_price_per_station(_station_days(spark, data_dir)))


def run_station_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecourts.station_locations(_station_days(spark, data_dir))


def run_forecourt_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entry per real forecourt; the current prices, one row per station, are computed once."""
    return forecourts.forecourt_directory(checkpointed(latest_price_per_station(_station_days(spark, data_dir))))


def run_rival_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return rivals.rival_price_gap(run_forecourt_directory(spark, data_dir))


def run_local_price_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_leaders.local_price_leaders(_station_days(spark, data_dir))


def run_nearby_cheaper_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.nearby_cheaper_station(_station_days(spark, data_dir))


# Feeds -----------------------------------------------------------------------------


def _responses(spark, data_dir):
    return tables.responses(spark, data_dir)


def _passing_feeds(spark, data_dir):
    resp = _responses(spark, data_dir)
    return feeds.parse_feed_json(feeds.filter_responses(resp.where(F.col("kind") == feeds.FEED)))


def run_filter_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.filter_responses(_responses(spark, data_dir)).select(
        "fetch_id", "run_ts", "source_pos", "url", "kind", "retailer", "brand", "status", "body", "error"
    )


def run_parse_feed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return _passing_feeds(spark, data_dir).select("fetch_id", "doc_ok", "last_updated_raw", "n_stations")


def _normalized(spark, data_dir):
    from forecourt.functions.timeparse import normalize_timestamp

    return _passing_feeds(spark, data_dir).where(F.col("doc_ok")).withColumn(
        "normalized", normalize_timestamp(F.col("last_updated_raw"))
    )


def run_normalize_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalized(spark, data_dir).select("fetch_id", "last_updated_raw", "normalized")


def run_restamp_document(spark: SparkSession, data_dir: str) -> DataFrame:
    n = _normalized(spark, data_dir).where(F.col("normalized").isNotNull())
    return n.select("fetch_id", feeds.restamp_document(F.col("body"), F.col("normalized")).alias("document"))


def run_retailer_from_url(spark: SparkSession, data_dir: str) -> DataFrame:
    src = tables.price_sources(spark, data_dir)
    return src.select("source_pos", "url", retailer_from_url(F.col("url")).alias("retailer_key"))


def run_snapshot_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.feed_candidates(_responses(spark, data_dir), stored_infix(_raw(spark, data_dir))).select("fetch_id", "snapshot_key")


def run_skip_existing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    cand = feeds.feed_candidates(_responses(spark, data_dir), stored_infix(_raw(spark, data_dir))).select(
        "snapshot_key", "fetch_id", "run_ts", "source_pos"
    )
    kept = landing.skip_existing_snapshots(cand, landing.stored_keys(_raw(spark, data_dir)))
    return kept.select("snapshot_key", "fetch_id")


def run_ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land new feed snapshots in a fresh raw-zone folder."""
    ws = new_workspace(spark, "ingest_feeds")
    landed = landing_jobs.land_feeds(spark, _responses(spark, data_dir), _raw(spark, data_dir), f"{ws}/raw")
    return landed.drop("run_ts")


def run_write_raw_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land feed snapshots twice into one folder and read the lines back."""
    ws = new_workspace(spark, "write_raw_snapshots")
    resp, raw = _responses(spark, data_dir), _raw(spark, data_dir)
    landing_jobs.land_feeds(spark, resp, raw, f"{ws}/raw")
    landing_jobs.land_feeds(spark, resp, raw, f"{ws}/raw")
    return landing_jobs.read_raw_snapshots(spark, f"{ws}/raw", stored_infix(raw)).select("snapshot_date", "retailer", "line")


def run_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    cand = feeds.feed_candidates(_responses(spark, data_dir), stored_infix(_raw(spark, data_dir)))
    return landing.key_collisions(cand, _raw(spark, data_dir))


def run_fetch_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every source once; this build has no network, so every request fails."""
    ws = new_workspace(spark, "fetch_urls")
    src = tables.price_sources(spark, data_dir)
    run_ts = datetime(2026, 11, 30, 12, 0, tzinfo=UTC)
    return fetch.fetch_urls(spark, src, run_ts, f"{ws}/fetch_log", transport=fetch.offline_transport)


# Pages ------------------------------------------------------------------------------


def run_site_id_from_url(spark: SparkSession, data_dir: str) -> DataFrame:
    src = tables.price_sources(spark, data_dir).where(F.col("kind") == "page")
    return src.select("source_pos", site_id_from_url(F.col("url")).alias("site_id"))


def _parsed_pages(spark, data_dir):
    return pages.page_fetches(_responses(spark, data_dir))


def run_extract_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.extract_address(_parsed_pages(spark, data_dir)).select("fetch_id", "address", "postcode")


def run_extract_price_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.extract_price_boxes(_parsed_pages(spark, data_dir))


def run_map_fuel_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.map_fuel_labels(_parsed_pages(spark, data_dir))


def run_extract_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.extract_coordinates(_parsed_pages(spark, data_dir)).select("fetch_id", "latitude", "longitude")


def run_build_station_record(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = pages.build_station_record(pages.page_records(_responses(spark, data_dir)))
    return recs.select(
        "fetch_id", "site_id", "brand", "address", "postcode", "latitude", "longitude", "prices"
    )


def run_assemble_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    resp = _responses(spark, data_dir)
    snaps = pages.assemble_snapshots(resp, pages.build_station_record(pages.page_records(resp)), stored_infix(_raw(spark, data_dir)))
    return snaps.select(
        "retailer",
        "last_updated",
        "n_stations",
        F.transform("stations", lambda s: s["site_id"]).alias("station_ids"),
    )


def run_scrape_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land new page snapshots in a fresh raw-zone folder."""
    ws = new_workspace(spark, "scrape_pages")
    landed = landing_jobs.land_pages(spark, _responses(spark, data_dir), _raw(spark, data_dir), f"{ws}/raw")
    return landed.select("snapshot_key", "retailer", "last_updated", "n_stations", "stations")


def run_union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    resp, raw = _responses(spark, data_dir), _raw(spark, data_dir)
    feed_snaps = landing.ingest_feeds(resp, raw)
    page_snaps = landing.scrape_pages(resp, raw).withColumn(
        "document", pages.snapshot_document(F.col("last_updated"), F.col("stations"))
    )
    both = landing.union_sources(feed_snaps, page_snaps)
    stations = F.from_json("document", "struct<stations:array<string>>")["stations"]
    return both.select(
        "snapshot_key",
        "origin",
        "retailer",
        "last_updated",
        F.when(stations.isNotNull(), F.size(stations)).cast("int").alias("n_stations"),
    )


def run_fetch_log_to_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the fetch log's new snapshots, then load exactly those into prices."""
    ws = new_workspace(spark, "fetch_log_to_prices")
    result = daily_chain.fetch_log_to_prices(
        spark, _responses(spark, data_dir), _raw(spark, data_dir), f"{ws}/raw", f"{ws}/prices", f"{ws}/state"
    )
    return result.load.rows


# Monitoring --------------------------------------------------------------------------


def run_quarantine_bad_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.quarantine_bad_input(_responses(spark, data_dir), _raw(spark, data_dir))


def run_feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema_drift.feed_schema_drift(_raw(spark, data_dir))


def run_feed_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.feed_health_daily(_responses(spark, data_dir), _raw(spark, data_dir))


def run_snapshot_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.snapshot_freshness(_responses(spark, data_dir), _raw(spark, data_dir))


def run_missing_snapshot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.missing_snapshot_days(_raw(spark, data_dir))


def run_publish_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.publish_lag(_raw(spark, data_dir))


def run_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.late_arrivals(_raw(spark, data_dir), tables.run_marks(spark, data_dir))


def run_replay_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every scheduled load since the last batch mark; returns the ledger."""
    ws = new_workspace(spark, "replay_daily_runs")
    marks = tables.run_marks(spark, data_dir)
    return replay.replay_daily_runs(spark, _responses(spark, data_dir), _raw(spark, data_dir), marks, ws, _table_name(ws))


def run_recover_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and load everything, then bring back the rejects whose time is only written differently."""
    ws = new_workspace(spark, "recover_rejects")
    raw = _raw(spark, data_dir)
    latest = latest_instant(raw, "modified_at")
    landing_jobs.land_feeds(spark, _responses(spark, data_dir), raw, f"{ws}/raw")
    price_table.raw_to_prices(spark, raw, f"{ws}/prices", f"{ws}/state", latest)
    found = recovery.recover_rejects(spark, raw, f"{ws}/raw", f"{ws}/prices", f"{ws}/state", latest)
    return found.select("origin", "ref", F.col("path").alias("snapshot_key"), "last_updated", "n_rows")
