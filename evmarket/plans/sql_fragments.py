"""DuckDB expressions that state the cleaning rules independently of Spark.

They are the building blocks of the reference SQL the tests compare the jobs with.
"""

from __future__ import annotations

from evmarket.functions.missing import MISSING_TOKENS

TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)

# Python's str.strip() white space: Unicode White_Space plus the ASCII information separators.
SPACE = r"[\t\n\x0b\f\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def missing(x: str) -> str:
    return f"(CASE WHEN {x} IN ({TOKENS}) THEN NULL ELSE {x} END)"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def number(x: str) -> str:
    """A plain decimal number as double, else null (no missing-token step)."""
    s = strip(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN CAST({s} AS DOUBLE) END)"
    )


def coerce(x: str) -> str:
    return number(missing(x))


def percent(x: str) -> str:
    s = strip(missing(x))
    return number(f"replace(replace({s}, '%', ''), ',', '.')")


def flag(x: str) -> str:
    return f"coalesce(lower({x}) IN ('true', '1', 'yes'), false)"


def round2(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100)"


def round0(x: str) -> str:
    return f"round_even({x}, 0)"


def trunc_long(x: str) -> str:
    return f"CAST(trunc({x}) AS BIGINT)"


def text_key(x: str) -> str:
    return f"regexp_replace(lower(strip_accents({x})), '[^\\p{{L}}\\p{{N}}]', '', 'g')"


def title(x: str) -> str:
    runs = f"regexp_extract_all({x}, '([{CASED}]+|[^{CASED}]+)')"
    return (
        f"array_to_string(list_transform({runs}, lambda r: CASE WHEN regexp_matches(r, '^[{CASED}]') "
        f"THEN upper(r[1]) || lower(r[2:]) ELSE r END), '')"
    )


def year(x: str) -> str:
    return f"CAST(trunc({coerce(x)}) AS INTEGER)"


UNKNOWN_KEYS = "'', 'na', 'nan', 'none', 'null', 'naoinformado', 'notinformed'"

ALIAS_KEYS = f"""alias_keys AS (
    SELECT {text_key(strip('alias'))} AS alias_key, min(state) AS alias_state
    FROM state_aliases GROUP BY 1
)"""


def canonical(raw: str) -> str:
    """Canonical state of ``raw``; needs ``alias_keys`` joined as ``ak`` on the key."""
    s = strip(missing(raw))
    return (
        f"(CASE WHEN {s} IS NULL THEN 'Nao informado' "
        f"WHEN {text_key(s)} IN ({UNKNOWN_KEYS}) THEN 'Nao informado' "
        f"WHEN ak.alias_state IS NOT NULL THEN ak.alias_state ELSE {title(s)} END)"
    )


def city(x: str) -> str:
    return f"coalesce({strip(missing(x))}, 'Nao informada')"


PREPARED_STATIONS = f"""{ALIAS_KEYS},
prepared_stations AS (
    SELECT {missing('s.id')} AS id,
           {city('s.city')} AS city,
           upper({missing('s.country_code')}) AS country_code,
           {canonical('s.state_province')} AS state,
           coalesce({coerce('s.power_kw')}, 0.0) AS power_kw,
           {flag(missing('s.is_fast_dc'))} AS is_fast_dc
    FROM charging_stations s
    LEFT JOIN alias_keys ak ON ak.alias_key = {text_key(strip(missing('s.state_province')))}
)"""

STATE_METRICS = f"""{PREPARED_STATIONS},
br AS (SELECT * FROM prepared_stations WHERE country_code = 'BR'),
known AS (
    SELECT * FROM br
    WHERE state <> 'Nao informado' OR NOT EXISTS (SELECT 1 FROM br WHERE state <> 'Nao informado')
),
state_metrics AS (
    SELECT state, count(id) AS stations, count(DISTINCT city) AS cities,
           avg(power_kw) AS avg_power_kw, avg(CAST(is_fast_dc AS INTEGER)) * 100 AS fast_dc_rate
    FROM known GROUP BY state
)"""

SCORED = f"""{STATE_METRICS},
maxima AS (
    SELECT greatest(CAST(max(stations) AS DOUBLE), 1.0) AS ms, greatest(max(avg_power_kw), 1.0) AS mp
    FROM state_metrics
),
scored AS (
    SELECT m.*, stations / x.ms AS stations_norm, avg_power_kw / x.mp AS power_norm,
           100 * (0.55 * (stations / x.ms) + 0.25 * (fast_dc_rate / 100) + 0.20 * (avg_power_kw / x.mp)) AS score
    FROM state_metrics m CROSS JOIN maxima x
),
ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY score DESC, state ASC) AS INTEGER) AS rank FROM scored
)"""

TOP_STATES = f"""{SCORED},
top_states AS (
    SELECT rank AS position, state AS estado, stations, cities,
           {round2('avg_power_kw')} AS avg_power_kw, {round2('fast_dc_rate')} AS fast_dc_rate,
           {round2('score')} AS attractiveness_score
    FROM ranked WHERE rank <= 20
)"""

PREPARED_FLEET = f"""prepared_fleet AS (
    SELECT {missing('Modelo')} AS model, {missing('Fabricante')} AS manufacturer,
           coalesce({coerce('Quantidade')}, 0.0) AS quantity, {percent('MarketShare')} AS market_share
    FROM fleet_models
)"""

MONTHS = (
    "janeiro", "fevereiro", "marco", "abril", "maio", "junho",
    "julho", "agosto", "setembro", "outubro", "novembro", "dezembro",
)

_month_values = ",\n           ".join(f"{coerce(m)} AS {m}" for m in MONTHS)
_month_sum = " + ".join(f"coalesce({coerce(m)}, 0.0)" for m in MONTHS)

PREPARED_SALES = f"""prepared_sales AS (
    SELECT series, {year('ano')} AS year,
           {_month_values},
           coalesce({coerce('total')}, {_month_sum}) AS total
    FROM sales_monitor
    WHERE {year('ano')} IS NOT NULL
)"""

YEARLY = f"""{PREPARED_SALES},
yearly AS (
    SELECT series, CAST(row_number() OVER (PARTITION BY series ORDER BY year, total) AS INTEGER) AS position,
           year, CAST(round_even(coalesce(total, 0.0), 0) AS BIGINT) AS units
    FROM prepared_sales
),
yoy AS (
    SELECT *, CASE WHEN lag(units) OVER w IS NOT NULL AND lag(units) OVER w <> 0
                   THEN {round2('(units - lag(units) OVER w) / CAST(lag(units) OVER w AS DOUBLE) * 100')} END AS yoy_pct
    FROM yearly WINDOW w AS (PARTITION BY series ORDER BY position)
),
cagr AS (
    SELECT series, arg_min(units, position) AS first_units, arg_max(units, position) AS last_units,
           CAST(count(*) AS INTEGER) AS periods
    FROM yearly GROUP BY series
),
cagr_rate AS (
    SELECT *, CASE WHEN periods <= 1 OR first_units <= 0 THEN 0.0
                   WHEN last_units < 0 THEN NULL
                   ELSE {round2('(pow(CAST(last_units AS DOUBLE) / first_units, 1.0 / (periods - 1)) - 1) * 100')} END AS cagr_pct
    FROM cagr
)"""

_month_rows = ", ".join(f"({i + 1}, '{m}')" for i, m in enumerate(MONTHS))

SEASONALITY = f"""{PREPARED_SALES},
months(month_no, month) AS (VALUES {_month_rows}),
unpivoted AS (
    SELECT p.series, p.year, m.month_no, m.month,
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
)"""
