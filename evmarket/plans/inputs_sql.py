"""Reference SQL (DuckDB) of the input-reading jobs, over the input tables as views."""

from evmarket.plans.sql_fragments import (
    ALIAS_KEYS, canonical, city, coerce, flag, missing, percent, round0, round2, strip, text_key, title, trunc_long,
)

POWER_READINGS_SQL = f"""SELECT raw_power, {coerce('raw_power')} AS power, coalesce({coerce('raw_power')}, 0.0) AS power_or_zero
FROM (SELECT DISTINCT power_kw AS raw_power FROM charging_stations)"""

SHARE_READINGS_SQL = f"""SELECT raw_share, {percent('raw_share')} AS market_share
FROM (SELECT DISTINCT MarketShare AS raw_share FROM fleet_models)"""

FLAG_READINGS_SQL = f"""SELECT raw_flag, {flag('raw_flag')} AS is_fast_dc
FROM (SELECT DISTINCT is_fast_dc AS raw_flag FROM charging_stations)"""

STATE_KEYS_SQL = f"""SELECT raw_state, {text_key('raw_state')} AS key
FROM (SELECT DISTINCT state_province AS raw_state FROM charging_stations WHERE state_province IS NOT NULL)"""

STATE_TITLES_SQL = f"""SELECT raw_state, {title(strip('raw_state'))} AS title
FROM (SELECT DISTINCT state_province AS raw_state FROM charging_stations WHERE state_province IS NOT NULL)"""

CANONICAL_STATES_SQL = f"""WITH {ALIAS_KEYS},
raw AS (SELECT DISTINCT state_province AS raw_state FROM charging_stations)
SELECT raw_state, {canonical('raw_state')} AS state
FROM raw LEFT JOIN alias_keys ak ON ak.alias_key = {text_key(strip(missing('raw_state')))}"""

CITY_DEFAULTS_SQL = f"""SELECT raw_city, {city('raw_city')} AS city
FROM (SELECT DISTINCT city AS raw_city FROM charging_stations)"""

ROUNDED_POWER_SQL = f"""SELECT power, {round2('power')} AS round2, {round0('power')} AS round0, {trunc_long('power')} AS truncated
FROM (SELECT DISTINCT {coerce('power_kw')} AS power FROM charging_stations) WHERE power IS NOT NULL"""
