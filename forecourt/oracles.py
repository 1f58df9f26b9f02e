"""Reference SQL (DuckDB dialect) per job or report, gathered from the modules.

Each statement reads the input tables as views named after them and states
the result of the Spark job of the same name; the tests compare the two on
the sample data sets. Jobs whose output is the price table, the station-day
table or a report read back from storage share that table's statement.
"""

from __future__ import annotations

from forecourt.operators import (
    flatten,
    forecourts,
    history,
    monitoring,
    price_leaders,
    price_trends,
    reports,
    restated,
    rivals,
    schema_drift,
    spatial,
    station_days,
    time_weighted,
)
from forecourt.plans import export
from forecourt.sources import feeds

ORACLE_SQL: dict[str, str] = {
    # Raw-zone scan and flatten.
    "scan_raw_json": flatten.SCAN_RAW_JSON_SQL,
    "explode_stations": flatten.EXPLODE_STATIONS_SQL,
    "flatten_station": flatten.FLATTEN_STATION_SQL,
    "cast_coordinates": flatten.CAST_COORDINATES_SQL,
    "conform_prices": flatten.CONFORM_PRICES_SQL,
    "normalize_brand": flatten.NORMALIZE_BRAND_SQL,
    "split_date_time": flatten.SPLIT_DATE_TIME_SQL,
    "prices_with_retailer": station_days.PRICES_WITH_RETAILER_SQL,
    "station_day_prices": station_days.STATION_DAY_PRICES_SQL,
    # Loads and tables read back.
    "raw_to_prices": flatten.RAW_TO_PRICES_SQL,
    "write_partitioned_prices": flatten.ALL_PRICE_ROWS_SQL,
    "rerun_raw_to_prices": flatten.ALL_PRICE_ROWS_SQL,
    "reprocess_dates": flatten.ALL_PRICE_ROWS_SQL,
    "register_price_table": flatten.ALL_PRICE_ROWS_SQL,
    "merge_station_days": station_days.STATION_DAY_PRICES_SQL,
    "run_sql": reports.DAILY_BRAND_UNLEADED_SQL,
    "price_report_export": export.PRICE_REPORT_EXPORT_SQL,
    "latest_price_per_station": spatial.LATEST_PRICE_PER_STATION_SQL + "\nSELECT * FROM latest",
    "list_new_files": monitoring.LIST_NEW_FILES_SQL,
    "high_water_mark": monitoring.HIGH_WATER_MARK_SQL,
    # Histories.
    "price_changes": history.PRICE_CHANGES_SQL,
    "price_spells": history.PRICE_SPELLS_SQL,
    "stale_prices": history.STALE_PRICES_SQL,
    "rolling_7day_price": history.ROLLING_7DAY_PRICE_SQL,
    "station_first_last_seen": history.STATION_FIRST_LAST_SEEN_SQL,
    "station_dropouts": history.STATION_DROPOUTS_SQL,
    "price_volatility": history.PRICE_VOLATILITY_SQL,
    "synchronized_price_moves": history.SYNCHRONIZED_PRICE_MOVES_SQL,
    "station_attribute_history": history.STATION_ATTRIBUTE_HISTORY_SQL,
    "brand_switches": history.BRAND_SWITCHES_SQL,
    "price_change_frequency": history.PRICE_CHANGE_FREQUENCY_SQL,
    # Reports.
    "daily_brand_unleaded": reports.DAILY_BRAND_UNLEADED_SQL,
    "daily_fuel_stats": reports.DAILY_FUEL_STATS_SQL,
    "brand_fuel_rollup": reports.BRAND_FUEL_ROLLUP_SQL,
    "retailer_daily_summary": reports.RETAILER_DAILY_SUMMARY_SQL,
    "cheapest_per_postcode_area": reports.CHEAPEST_PER_POSTCODE_AREA_SQL,
    "top_cheapest_stations": reports.TOP_CHEAPEST_STATIONS_SQL,
    "fuel_spread_per_station": reports.FUEL_SPREAD_PER_STATION_SQL,
    "retailer_price_index": reports.RETAILER_PRICE_INDEX_SQL,
    "brand_normalization_audit": reports.BRAND_NORMALIZATION_AUDIT_SQL,
    "regional_grid_prices": reports.REGIONAL_GRID_PRICES_SQL,
    "partition_row_counts": reports.PARTITION_ROW_COUNTS_SQL,
    "price_anomalies": reports.PRICE_ANOMALIES_SQL,
    "price_unit_outliers": reports.PRICE_UNIT_OUTLIERS_SQL,
    "duplicate_station_rows": reports.DUPLICATE_STATION_ROWS_SQL,
    "clean_price_history": price_trends.CLEAN_PRICE_HISTORY_SQL,
    "chained_price_index": price_trends.CHAINED_PRICE_INDEX_SQL,
    "time_weighted_prices": time_weighted.TIME_WEIGHTED_PRICES_SQL,
    "restated_report_figures": restated.RESTATED_REPORT_FIGURES_SQL,
    # Spatial.
    "station_locations": forecourts.STATION_LOCATIONS_SQL,
    "rival_price_gap": rivals.RIVAL_PRICE_GAP_SQL,
    "forecourt_directory": forecourts.FORECOURT_DIRECTORY_SQL,
    "local_price_leaders": price_leaders.LOCAL_PRICE_LEADERS_SQL,
    "cross_retailer_duplicates": spatial.CROSS_RETAILER_DUPLICATES_SQL,
    "station_identity_resolution": spatial.STATION_IDENTITY_RESOLUTION_SQL,
    "nearby_cheaper_station": spatial.NEARBY_CHEAPER_STATION_SQL,
    # Feeds, pages and monitoring.
    "filter_responses": feeds.FILTER_RESPONSES_SQL,
    "parse_feed_json": feeds.PARSE_FEED_JSON_SQL,
    "normalize_timestamp": feeds.NORMALIZE_TIMESTAMP_SQL,
    "retailer_from_url": feeds.RETAILER_FROM_URL_SQL,
    "snapshot_key": feeds.SNAPSHOT_KEY_SQL,
    "skip_existing_snapshots": feeds.SKIP_EXISTING_SNAPSHOTS_SQL,
    "feed_schema_drift": schema_drift.FEED_SCHEMA_DRIFT_SQL,
    "missing_snapshot_days": monitoring.MISSING_SNAPSHOT_DAYS_SQL,
    "publish_lag": monitoring.PUBLISH_LAG_SQL,
    "late_arrivals": monitoring.LATE_ARRIVALS_SQL,
    "snapshot_freshness": monitoring.SNAPSHOT_FRESHNESS_SQL,
}
