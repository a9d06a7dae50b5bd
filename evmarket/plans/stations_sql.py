"""Reference SQL (DuckDB) of the station jobs, over the input tables as views."""

from evmarket.plans.sql_fragments import (
    ALIAS_KEYS, PREPARED_SALES, canonical, strip, text_key, PREPARED_STATIONS, SCORED, STATE_METRICS, TOP_STATES, coerce, missing, round2,
)

PREPARED_STATIONS_SQL = f"WITH {PREPARED_STATIONS} SELECT * FROM prepared_stations"

COUNTRY_STATIONS_SQL = f"WITH {PREPARED_STATIONS} SELECT * FROM prepared_stations WHERE country_code = 'BR'"

KNOWN_STATE_STATIONS_SQL = f"WITH {STATE_METRICS} SELECT * FROM known"

STATION_COUNT_SQL = f"WITH {PREPARED_STATIONS} SELECT count(*) AS br_station_count FROM prepared_stations WHERE country_code = 'BR'"

STATE_METRICS_SQL = f"WITH {STATE_METRICS} SELECT * FROM state_metrics"

MAX_NORMALIZE_SQL = f"WITH {SCORED} SELECT state, stations_norm, power_norm FROM scored"

STATE_ATTRACTIVENESS_SQL = f"""WITH {SCORED}
SELECT state, stations, cities, avg_power_kw, fast_dc_rate, score, rank FROM ranked"""

TOP_STATES_SQL = f"WITH {TOP_STATES} SELECT * FROM top_states"

RECOMMENDED_STATE_SQL = f"""WITH {SCORED}
SELECT coalesce((SELECT state FROM ranked WHERE rank = 1), 'Sem dados') AS recommended_state"""

FAST_RATE_FILTER_SQL = f"WITH {TOP_STATES} SELECT * FROM top_states WHERE fast_dc_rate >= 0"

STATE_DETAIL_SQL = f"WITH {TOP_STATES} SELECT * FROM top_states WHERE estado = 'Sao Paulo'"

TOP_STATE_SHARE_SQL = f"""WITH {STATE_METRICS},
best AS (SELECT stations FROM state_metrics ORDER BY stations DESC, state ASC LIMIT 10),
total AS (SELECT count(*) AS n FROM br)
SELECT CAST(coalesce((SELECT sum(stations) FROM best), 0) AS BIGINT) AS top_stations,
       (SELECT n FROM total) AS br_stations,
       CASE WHEN (SELECT n FROM total) > 0
            THEN {round2('coalesce((SELECT sum(stations) FROM best), 0) / CAST((SELECT n FROM total) AS DOUBLE) * 100')}
            ELSE 0.0 END AS share_pct"""

STATIONS_PER_CITY_SQL = f"""WITH {STATE_METRICS}
SELECT state, stations, cities, CASE WHEN cities > 0 THEN stations / CAST(cities AS DOUBLE) END AS stations_per_city
FROM state_metrics"""

COMPLETE_FEATURES_SQL = f"""SELECT id, latitude, longitude, {coerce('power_kw')} AS power_kw
FROM charging_stations
WHERE country_code = 'BR' AND latitude IS NOT NULL AND longitude IS NOT NULL AND {coerce('power_kw')} IS NOT NULL"""

STANDARDIZED_FEATURES_SQL = f"""WITH f AS ({COMPLETE_FEATURES_SQL}),
s AS (SELECT avg(latitude) AS m0, stddev_pop(latitude) AS s0, avg(longitude) AS m1, stddev_pop(longitude) AS s1,
             avg(power_kw) AS m2, stddev_pop(power_kw) AS s2 FROM f)
SELECT id, latitude, longitude, power_kw,
       (latitude - m0) / CASE WHEN s0 > 0 THEN s0 ELSE 1 END AS z_latitude,
       (longitude - m1) / CASE WHEN s1 > 0 THEN s1 ELSE 1 END AS z_longitude,
       (power_kw - m2) / CASE WHEN s2 > 0 THEN s2 ELSE 1 END AS z_power
FROM f CROSS JOIN s"""

CSV_SCAN_COLUMNS_SQL = (
    "SELECT "
    + ", ".join(f"{missing(c)} AS {c}" for c in ("id", "city", "country_code", "state_province", "power_kw", "is_fast_dc"))
    + " FROM charging_stations"
)

CSV_SCAN_SQL = (
    "SELECT "
    + ", ".join(
        f"{missing(c)} AS {c}" for c in ("id", "name", "operator", "city", "country_code", "state_province")
    )
    + ", latitude, longitude, "
    + ", ".join(f"{missing(c)} AS {c}" for c in ("power_kw", "is_fast_dc"))
    + ", connector_types, updated_at FROM charging_stations"
)

STATE_SALES_PER_STATION_SQL = f"""WITH {STATE_METRICS}, {PREPARED_SALES},
by_code AS (
    SELECT split_part(series, '-', 2) AS state_code, sum(total) AS units_sold
    FROM (SELECT series, year, max(coalesce(total, 0.0)) AS total FROM prepared_sales GROUP BY series, year)
    WHERE split_part(series, '-', 2) NOT IN ('', 'ALL') GROUP BY 1
),
named AS (
    SELECT {canonical('b.state_code')} AS state, sum(b.units_sold) AS units_sold
    FROM by_code b LEFT JOIN alias_keys ak ON ak.alias_key = {text_key(strip('b.state_code'))}
    GROUP BY 1
)
SELECT coalesce(n.state, m.state) AS state, coalesce(n.units_sold, 0.0) AS units_sold,
       coalesce(m.stations, 0) AS stations,
       CASE WHEN m.stations > 0 THEN n.units_sold / CAST(m.stations AS DOUBLE) END AS sales_per_station
FROM named n FULL JOIN state_metrics m ON n.state = m.state"""

TOP_CITIES_BY_STATE_SQL = f"""WITH {STATE_METRICS},
per_city AS (SELECT state, city, count(id) AS stations FROM known GROUP BY state, city),
ranked AS (
    SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY trim(city) IN ('', 'Nao informada'), stations DESC, city ASC) AS INTEGER) AS city_rank,
           city, stations, sum(stations) OVER (PARTITION BY state) AS state_stations
    FROM per_city
)
SELECT state, city_rank, city, stations, CAST(state_stations AS BIGINT) AS state_stations,
       CASE WHEN state_stations > 0 THEN {round2('stations / CAST(state_stations AS DOUBLE) * 100')} END AS share_pct
FROM ranked WHERE city_rank <= 3 AND trim(city) NOT IN ('', 'Nao informada')"""
