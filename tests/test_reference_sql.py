"""Each job against its DuckDB reference SQL over the same Parquet tables."""

import pytest

from evmarket.plans import exports, fleet, fleet_sql, inputs, inputs_sql, sales, sales_sql, stations, stations_sql
from evmarket.plans import clustering
from evmarket.streaming import fleet as fleet_stream
from evmarket.streaming import stations as station_stream
from tests.helpers import compare, data_dir, duck

CASES = [
    (inputs.csv_scan, stations_sql.CSV_SCAN_SQL),
    (inputs.csv_scan_columns, stations_sql.CSV_SCAN_COLUMNS_SQL),
    (inputs.coerce_numeric_values, inputs_sql.POWER_READINGS_SQL),
    (inputs.parse_percent_values, inputs_sql.SHARE_READINGS_SQL),
    (inputs.parse_flag_values, inputs_sql.FLAG_READINGS_SQL),
    (inputs.text_key_values, inputs_sql.STATE_KEYS_SQL),
    (inputs.title_case_values, inputs_sql.STATE_TITLES_SQL),
    (inputs.canonical_state_values, inputs_sql.CANONICAL_STATES_SQL),
    (inputs.city_default_values, inputs_sql.CITY_DEFAULTS_SQL),
    (inputs.rounded_power_values, inputs_sql.ROUNDED_POWER_SQL),
    (fleet.prepared_fleet, fleet_sql.PREPARED_FLEET_SQL),
    (fleet.fleet_totals, fleet_sql.FLEET_TOTALS_SQL),
    (fleet.manufacturer_totals, fleet_sql.MANUFACTURER_TOTALS_SQL),
    (fleet.market_leader, fleet_sql.MARKET_LEADER_SQL),
    (fleet.top_n_concentration, fleet_sql.TOP_N_CONCENTRATION_SQL),
    (fleet.top_model, fleet_sql.TOP_MODEL_SQL),
    (fleet.top_models, fleet_sql.TOP_MODELS_SQL),
    (fleet.top_manufacturers, fleet_sql.TOP_MANUFACTURERS_SQL),
    (fleet.top_model_totals, fleet_sql.TOP_MODEL_TOTALS_SQL),
    (fleet.distinct_values, fleet_sql.DISTINCT_VALUES_SQL),
    (fleet.vehicles_per_station, fleet_sql.VEHICLES_PER_STATION_SQL),
    (fleet_stream.fleet_stream_totals, fleet_sql.MANUFACTURER_TOTALS_SQL),
    (exports.export_models_csv, fleet_sql.EXPORTED_MODELS_SQL),
    (sales.prepared_sales, sales_sql.PREPARED_SALES_SQL),
    (sales.drop_invalid_years, sales_sql.VALID_YEARS_SQL),
    (sales.backfill_total, sales_sql.BACKFILLED_TOTALS_SQL),
    (sales.drop_last_period, sales_sql.DROP_LAST_PERIOD_SQL),
    (sales.yearly_sales, sales_sql.YEARLY_SALES_SQL),
    (sales.yoy_growth, sales_sql.YOY_GROWTH_SQL),
    (sales.sales_cagr, sales_sql.SALES_CAGR_SQL),
    (sales.monthly_seasonality, sales_sql.MONTHLY_SEASONALITY_SQL),
    (sales.best_month, sales_sql.BEST_MONTH_SQL),
    (sales.sales_unpivot, sales_sql.SALES_UNPIVOT_SQL),
    (sales.series_growth_summary, sales_sql.SERIES_GROWTH_SUMMARY_SQL),
    (stations.prepared_stations, stations_sql.PREPARED_STATIONS_SQL),
    (stations.country_stations, stations_sql.COUNTRY_STATIONS_SQL),
    (stations.known_state_stations, stations_sql.KNOWN_STATE_STATIONS_SQL),
    (stations.complete_features, stations_sql.COMPLETE_FEATURES_SQL),
    (clustering.standardize_features, stations_sql.STANDARDIZED_FEATURES_SQL),
    (stations.station_count, stations_sql.STATION_COUNT_SQL),
    (stations.state_metrics, stations_sql.STATE_METRICS_SQL),
    (stations.max_normalize, stations_sql.MAX_NORMALIZE_SQL),
    (stations.state_attractiveness, stations_sql.STATE_ATTRACTIVENESS_SQL),
    (station_stream.stations_stream_ranking, stations_sql.STATE_ATTRACTIVENESS_SQL),
    (stations.top_states, stations_sql.TOP_STATES_SQL),
    (stations.recommended_state, stations_sql.RECOMMENDED_STATE_SQL),
    (stations.fast_rate_filter, stations_sql.FAST_RATE_FILTER_SQL),
    (stations.state_detail, stations_sql.STATE_DETAIL_SQL),
    (stations.top_state_share, stations_sql.TOP_STATE_SHARE_SQL),
    (stations.stations_per_city, stations_sql.STATIONS_PER_CITY_SQL),
    (stations.state_sales_per_station, stations_sql.STATE_SALES_PER_STATION_SQL),
    (sales.sales_by_powertrain, sales_sql.SALES_BY_POWERTRAIN_SQL),
    (stations.top_cities_by_state, stations_sql.TOP_CITIES_BY_STATE_SQL),
    (exports.export_states_json, stations_sql.FAST_RATE_FILTER_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    root = data_dir(request.param)
    return root, duck(root)


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.rsplit('.', 1)[-1]}.{j.__name__}" for j, _ in CASES])
def test_matches_reference_sql(spark, tables, job, sql):
    root, con = tables
    assert compare(job(spark, root).collect(), con.sql(sql).fetchall()) == []
