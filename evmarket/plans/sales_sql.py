"""Reference SQL (DuckDB) of the sales jobs, over the input tables as views."""

from evmarket.plans.sql_fragments import (
    ALIAS_KEYS, MONTHS, PREPARED_SALES, SEASONALITY, YEARLY, canonical, coerce, round2, strip, text_key, year,
)

PREPARED_SALES_SQL = f"WITH {PREPARED_SALES} SELECT * FROM prepared_sales"

VALID_YEARS_SQL = f"SELECT series, ano, {year('ano')} AS year FROM sales_monitor WHERE {year('ano')} IS NOT NULL"

BACKFILLED_TOTALS_SQL = f"""SELECT series, {year('ano')} AS year, {coerce('total')} AS given_total,
       coalesce({coerce('total')}, {' + '.join(f"coalesce({coerce(m)}, 0.0)" for m in MONTHS)}) AS total
FROM sales_monitor WHERE {year('ano')} IS NOT NULL"""

DROP_LAST_PERIOD_SQL = f"""WITH {PREPARED_SALES}
SELECT * EXCLUDE (last_year) FROM (
    SELECT *, max(year) OVER (PARTITION BY series) AS last_year FROM prepared_sales
) WHERE year < last_year"""

YEARLY_SALES_SQL = f"WITH {YEARLY} SELECT * FROM yearly"

YOY_GROWTH_SQL = f"WITH {YEARLY} SELECT series, position, year, units, yoy_pct FROM yoy"

SALES_CAGR_SQL = f"WITH {YEARLY} SELECT series, first_units, last_units, periods, cagr_pct FROM cagr_rate"

MONTHLY_SEASONALITY_SQL = f"WITH {SEASONALITY} SELECT * FROM seasonality"

BEST_MONTH_SQL = f"WITH {SEASONALITY} SELECT * FROM best"

SALES_UNPIVOT_SQL = f"WITH {SEASONALITY} SELECT series, year, month_no, month, units FROM unpivoted"

SERIES_GROWTH_SUMMARY_SQL = f"""WITH {YEARLY},
months(month_no, month) AS (VALUES {', '.join(f"({i + 1}, '{m}')" for i, m in enumerate(MONTHS))}),
unpivoted AS (
    SELECT p.series, m.month_no, m.month,
           CASE m.month_no {' '.join(f"WHEN {i + 1} THEN p.{mm}" for i, mm in enumerate(MONTHS))} END AS units
    FROM prepared_sales p CROSS JOIN months m
),
seasonality AS (
    SELECT series, month_no, month, CAST(round_even(coalesce(sum(units), 0.0), 0) AS BIGINT) AS units
    FROM unpivoted GROUP BY series, month_no, month
),
best AS (
    SELECT series, arg_max(month, units * 100 - month_no) AS best_month, max(units) AS best_month_units
    FROM seasonality GROUP BY series
),
spans AS (
    SELECT series, min(year) AS first_year, max(year) AS last_year, arg_max_null(yoy_pct, position) AS last_yoy_pct
    FROM yoy GROUP BY series
)
SELECT c.series, s.first_year, s.last_year, c.periods, c.first_units, c.last_units, c.cagr_pct,
       s.last_yoy_pct, b.best_month, b.best_month_units
FROM cagr_rate c JOIN spans s USING (series) JOIN best b USING (series)"""

SALES_BY_POWERTRAIN_SQL = f"""WITH {PREPARED_SALES}, {ALIAS_KEYS},
keyed AS (
    SELECT split_part(series, '-', 2) AS region_code, lower(split_part(series, '-', 3)) AS powertrain,
           series, year, max(coalesce(total, 0.0)) AS total
    FROM prepared_sales GROUP BY series, year
),
by_code AS (
    SELECT region_code, year, powertrain, sum(total) AS units, count(DISTINCT series) AS series
    FROM keyed WHERE region_code NOT IN ('', 'ALL') AND powertrain <> ''
    GROUP BY region_code, year, powertrain
),
named AS (
    SELECT {canonical('b.region_code')} AS state, b.year, b.powertrain,
           sum(b.units) AS units, sum(b.series) AS series
    FROM by_code b LEFT JOIN alias_keys ak ON ak.alias_key = {text_key(strip('b.region_code'))}
    GROUP BY 1, 2, 3
)
SELECT state, year, powertrain, CAST(round_even(units, 0) AS BIGINT) AS units, series,
       CASE WHEN sum(units) OVER (PARTITION BY state, year) <> 0
            THEN {round2('units / sum(units) OVER (PARTITION BY state, year) * 100')} END AS share_pct
FROM named"""
