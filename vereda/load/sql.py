"""DuckDB SQL equivalents of the load job results."""

from vereda.clean.sql import CLEAN_COUNTRIES, CLEAN_SURVEY, DERIVE_RISKS
from vereda.functions.sql import quote_literals, trim
from vereda.vocabulary import IMPACT_TYPES, RISK_TYPES
from vereda.warehouse.sql import (
    DEFAULT_LEVEL_ID,
    HOME_COUNTRY_ID,
    country_id_subquery,
    entry_id_subquery,
)


def highest(table: str, key: str) -> str:
    return f"(SELECT coalesce(max({key}), 0) FROM {table})"


_MAX_ENTRY_ID = highest("catalog_entries", "entry_id")

LOAD_GEOGRAPHY = f"""
WITH places AS ({CLEAN_COUNTRIES}),
regions AS (
    SELECT row_number() OVER (ORDER BY min(fetch_id)) AS region_id, arg_min(region, fetch_id) AS region
    FROM places WHERE length(region) <= 100 GROUP BY lower(places.region)
),
accepted AS (
    SELECT name, iso, region, fetch_id FROM places WHERE length(name) <= 150 AND length(iso) <= 10
    QUALIFY row_number() OVER (PARTITION BY lower(name) ORDER BY fetch_id) = 1
),
loaded AS (
    SELECT * FROM accepted
    UNION ALL
    SELECT 'Mexico', 'MX', 'Americas', NULL
    WHERE EXISTS (FROM places) AND NOT EXISTS (FROM accepted WHERE iso = 'MX' OR lower(name) = 'mexico')
)
SELECT row_number() OVER (ORDER BY fetch_id NULLS LAST) AS country_id, name, iso AS iso_code, region_id, r.region
FROM loaded LEFT JOIN regions r ON r.region = loaded.region
"""

LOAD_CATALOGS = f"""
WITH tidy AS (SELECT * REPLACE ({trim("name")} AS name, {trim("type")} AS type) FROM catalog_entries),
accepted AS (
    SELECT * FROM tidy
    WHERE CASE kind WHEN 'period' THEN year IS NOT NULL WHEN 'risk' THEN name IS NOT NULL
        WHEN 'level' THEN length(name) <= 100 WHEN 'category' THEN length(name) <= 100
        WHEN 'motive' THEN length(name) <= 150 WHEN 'impact' THEN length(name) <= 250 END
    QUALIFY kind NOT IN ('level', 'category')
        OR row_number() OVER (PARTITION BY kind, lower(name) ORDER BY entry_id) = 1
),
loaded AS (SELECT *, row_number() OVER (PARTITION BY kind ORDER BY entry_id) AS new_id FROM accepted)
SELECT kind, new_id, entry_id, if(kind = 'risk', left(name, 249), name) AS name,
    CASE kind WHEN 'risk' THEN if(type IN ({quote_literals(RISK_TYPES)}), type, 'Physical')
        WHEN 'impact' THEN if(type IN ({quote_literals(IMPACT_TYPES)}), type, 'Social') END AS type,
    year,
    (SELECT new_id FROM loaded c WHERE c.kind = 'category' AND c.entry_id = e.parent_id AND e.kind = 'motive')
        AS category_id
FROM loaded e
"""

_NEW_RISKS = f"SELECT {_MAX_ENTRY_ID} + row_number() OVER (ORDER BY first_report_id) AS risk_id, * FROM ({DERIVE_RISKS})"
LOAD_RISKS = f"""
SELECT entry_id AS risk_id, name AS description, type, false AS derived FROM catalog_entries WHERE kind = 'risk'
UNION ALL
SELECT risk_id, left(description, 249), type, true FROM ({_NEW_RISKS})
"""

LOAD_SURVEY_MIGRATIONS = f"""
WITH profiles AS ({CLEAN_SURVEY}),
stored_periods AS (SELECT year, max(entry_id) AS period_id FROM catalog_entries WHERE kind = 'period' GROUP BY year),
periods AS (
    SELECT * FROM stored_periods
    UNION ALL
    SELECT year, {_MAX_ENTRY_ID} + row_number() OVER (ORDER BY min(first_answer_id))
    FROM profiles ANTI JOIN stored_periods USING (year) GROUP BY year
),
resolved AS (
    SELECT *, coalesce({country_id_subquery("p.destination_country")}, {HOME_COUNTRY_ID}) AS destination_country_id,
        coalesce({entry_id_subquery("level", "p.socioeconomic_level")}, {DEFAULT_LEVEL_ID}) AS socioeconomic_level_id,
        coalesce({entry_id_subquery("motive", "p.motive")}, {entry_id_subquery("motive", "'Other'")}) AS motive_id
    FROM profiles p JOIN periods USING (year) WHERE {HOME_COUNTRY_ID} IS NOT NULL
)
SELECT first_answer_id, {highest("migrants", "migrant_id")} + count(*) OVER so_far AS migrant_id, 28 AS age, sex,
    {HOME_COUNTRY_ID} AS origin_country_id, socioeconomic_level_id,
    if(motive_id IS NULL, NULL, {highest("migrations", "migration_id")} + count(motive_id) OVER so_far) AS migration_id,
    destination_country_id, motive_id, period_id, status AS migration_status
FROM resolved
WINDOW so_far AS (ORDER BY first_answer_id)
"""

_INDEXED_MIGRATIONS_CTE = "lineup AS (SELECT migration_id, row_number() OVER (ORDER BY migration_id) - 1 AS place FROM migrations)"
LOAD_RISK_LINKS = f"""
WITH {_INDEXED_MIGRATIONS_CTE},
causes AS (
    SELECT *, row_number() OVER (ORDER BY risk_id) - 1 AS turn, (SELECT count(*) FROM migrations) AS size
    FROM ({_NEW_RISKS}) WHERE length(description) <= 249
)
SELECT risk_id, slot::INT AS slot, migration_id, description AS cause
FROM (SELECT *, unnest(range(least(10, size))) AS slot FROM causes)
JOIN lineup ON place = (turn * least(10, size) + slot) % size
"""

LOAD_IMPACT_LINKS = f"""
WITH {_INDEXED_MIGRATIONS_CTE},
seats AS (
    SELECT max(entry_id) AS impact_id, row_number() OVER (ORDER BY min(entry_id)) - 1 AS seat, count(*) OVER () AS size
    FROM catalog_entries WHERE kind = 'impact' GROUP BY {trim("type")}
)
SELECT migration_id, impact_id, place // size + 1 AS turn, turn <= 50 AS linked
FROM lineup JOIN seats ON place % size = seat
"""
