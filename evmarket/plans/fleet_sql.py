"""Reference SQL (DuckDB) of the fleet jobs, over the input tables as views."""

from evmarket.plans.sql_fragments import PREPARED_FLEET, PREPARED_STATIONS, round2, trunc_long

PREPARED_FLEET_SQL = f"WITH {PREPARED_FLEET} SELECT * FROM prepared_fleet"

FLEET_TOTALS_SQL = f"""WITH {PREPARED_FLEET}
SELECT {trunc_long('coalesce(sum(quantity), 0.0)')} AS total_units,
       count(DISTINCT model) AS total_models, count(DISTINCT manufacturer) AS total_manufacturers
FROM prepared_fleet"""

_TOTALS = f"""{PREPARED_FLEET},
totals AS (
    SELECT manufacturer, sum(quantity) AS units FROM prepared_fleet
    WHERE manufacturer IS NOT NULL GROUP BY manufacturer
),
ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY units DESC, manufacturer ASC) AS INTEGER) AS rank FROM totals
),
grand AS (SELECT coalesce(sum(quantity), 0.0) AS total FROM prepared_fleet)"""

MANUFACTURER_TOTALS_SQL = f"WITH {_TOTALS} SELECT manufacturer, units, rank FROM ranked"

TOP_MANUFACTURERS_SQL = f"WITH {_TOTALS} SELECT rank, manufacturer, {trunc_long('units')} AS units FROM ranked WHERE rank <= 8"

MARKET_LEADER_SQL = f"""WITH {_TOTALS},
top AS (SELECT * FROM ranked WHERE rank = 1)
SELECT coalesce((SELECT manufacturer FROM top), 'Sem dados') AS top_manufacturer,
       coalesce((SELECT {trunc_long('units')} FROM top), 0) AS top_manufacturer_units,
       coalesce(CASE WHEN (SELECT total FROM grand) > 0
                     THEN {round2('(SELECT units FROM top) / (SELECT total FROM grand) * 100')} ELSE 0.0 END, 0.0)
           AS top_manufacturer_share"""

TOP_N_CONCENTRATION_SQL = f"""WITH {_TOTALS},
top AS (SELECT coalesce(sum(units), 0.0) AS top_units FROM ranked WHERE rank <= 5)
SELECT top_units, CASE WHEN total > 0 THEN {round2('top_units / total * 100')} ELSE 0.0 END AS share_pct
FROM top CROSS JOIN grand"""

TOP_MODEL_SQL = f"""WITH {PREPARED_FLEET},
top AS (SELECT model, quantity FROM prepared_fleet
        ORDER BY quantity DESC, model ASC NULLS LAST, manufacturer ASC NULLS LAST LIMIT 1)
SELECT CASE WHEN (SELECT count(*) FROM prepared_fleet) = 0 THEN 'Sem dados' ELSE (SELECT model FROM top) END AS top_model,
       coalesce((SELECT {trunc_long('quantity')} FROM top), 0) AS top_model_units"""

TOP_MODELS_SQL = f"""WITH {PREPARED_FLEET}
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, model ASC NULLS LAST, manufacturer ASC NULLS LAST) AS INTEGER) AS position,
       model AS modelo, manufacturer AS fabricante, {trunc_long('quantity')} AS quantidade,
       {round2('coalesce(market_share, 0.0)')} AS market_share
FROM prepared_fleet
ORDER BY quantity DESC, model ASC NULLS LAST, manufacturer ASC NULLS LAST
LIMIT 50"""

TOP_MODEL_TOTALS_SQL = f"""WITH {PREPARED_FLEET},
totals AS (SELECT model, sum(quantity) AS units FROM prepared_fleet WHERE model IS NOT NULL GROUP BY model)
SELECT CAST(row_number() OVER (ORDER BY units DESC, model ASC) AS INTEGER) AS rank, model, units
FROM totals ORDER BY units DESC, model ASC LIMIT 10"""

DISTINCT_VALUES_SQL = f"""WITH {PREPARED_FLEET}
SELECT DISTINCT 'manufacturer' AS "column", manufacturer AS value FROM prepared_fleet
UNION
SELECT DISTINCT 'model' AS "column", model AS value FROM prepared_fleet"""

VEHICLES_PER_STATION_SQL = f"""WITH {PREPARED_FLEET}, {PREPARED_STATIONS},
u AS (SELECT {trunc_long('coalesce(sum(quantity), 0.0)')} AS total_units FROM prepared_fleet),
c AS (SELECT count(*) AS br_station_count FROM prepared_stations WHERE country_code = 'BR')
SELECT total_units, br_station_count,
       CASE WHEN br_station_count > 0 THEN total_units / CAST(br_station_count AS DOUBLE) END AS vehicles_per_station
FROM u CROSS JOIN c"""

EXPORTED_MODELS_SQL = TOP_MODELS_SQL.replace("LIMIT 50", "LIMIT 12")
