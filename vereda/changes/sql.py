"""DuckDB reference queries for the single-procedure jobs.

Jobs with interdependent calls are tested against a sequential replay instead.
"""

from vereda.functions.sql import quote_literals
from vereda.load.sql import highest
from vereda.vocabulary import SEXES
from vereda.warehouse.sql import COUNTRY_IDS, entries


def _distinct_calls_sql(*procedures: str) -> str:
    return f"(SELECT DISTINCT * FROM change_calls WHERE proc IN ({quote_literals(procedures)}))"


def _new_id_sql(table: str, key: str) -> str:
    running_count = "count(*) FILTER (outcome = 'inserted') OVER (ORDER BY call_id)"
    return f"CASE outcome WHEN 'inserted' THEN {highest(table, key)} + {running_count} END AS {key}"


INSERT_MIGRANTS = f"""
WITH judged AS (
    SELECT *, CASE WHEN sex IS NULL OR sex NOT IN ({quote_literals(SEXES)}) THEN 'bad_sex'
        WHEN age < 0 THEN 'bad_age'
        WHEN country_id IS NOT NULL AND country_id NOT IN {COUNTRY_IDS} THEN 'bad_country'
        WHEN level_id IS NOT NULL AND level_id NOT IN {entries("level")} THEN 'bad_level'
        ELSE 'inserted' END AS outcome
    FROM {_distinct_calls_sql("create_migrant")}
)
SELECT call_id, outcome, {_new_id_sql("migrants", "migrant_id")}, age, sex, country_id AS origin_country_id,
    level_id AS socioeconomic_level_id, CASE outcome WHEN 'inserted' THEN called_at END AS created_at
FROM judged
"""

INSERT_LINKS = f"""
WITH calls AS (
    SELECT call_id, replace(proc, 'create_migration_', '') AS kind, migration_id, entry_id
    FROM {_distinct_calls_sql("create_migration_risk", "create_migration_impact")}
),
judged AS (
    SELECT *, CASE WHEN NOT EXISTS (FROM migrations WHERE migration_id = c.migration_id) THEN 'bad_migration'
        WHEN NOT EXISTS (FROM catalog_entries WHERE kind = c.kind AND entry_id = c.entry_id) THEN 'bad_entry'
        WHEN row_number() OVER (PARTITION BY kind, migration_id, entry_id ORDER BY call_id) > 1 OR EXISTS (
            FROM migration_links WHERE kind = c.kind AND migration_id = c.migration_id AND entry_id = c.entry_id
        ) THEN 'duplicate'
        ELSE 'inserted' END AS outcome
    FROM calls c
)
SELECT *, {_new_id_sql("migration_links", "link_id")} FROM judged
"""

UPDATE_MIGRANTS = f"""
WITH last_calls AS (
    SELECT migrant_id, age, level_id, count(*) OVER same_migrant AS updates FROM {_distinct_calls_sql("update_migrant")}
    WHERE coalesce(age, 0) >= 0 AND (level_id IS NULL OR level_id IN {entries("level")})
    WINDOW same_migrant AS (PARTITION BY migrant_id)
    QUALIFY call_id = max(call_id) OVER same_migrant
)
SELECT migrant_id, if(updates IS NULL, m.age, c.age) AS age, sex, origin_country_id,
    if(updates IS NULL, socioeconomic_level_id, level_id) AS socioeconomic_level_id, created_at,
    coalesce(updates, 0) AS updates
FROM migrants m LEFT JOIN last_calls c USING (migrant_id)
"""

DELETE_MIGRANTS = f"""
WITH calls AS (
    SELECT call_id, migrant_id, EXISTS (FROM migrants WHERE migrant_id = c.migrant_id) AS is_stored,
        (SELECT count(*) FROM migrations WHERE migrant_id = c.migrant_id) AS moves,
        row_number() OVER (PARTITION BY migrant_id ORDER BY call_id) AS attempt
    FROM {_distinct_calls_sql("delete_migrant")} c
)
SELECT call_id, migrant_id,
    CASE WHEN is_stored AND moves > 0 THEN 'referenced' WHEN is_stored AND attempt = 1 THEN 'deleted'
        ELSE 'not_found' END AS outcome,
    if(is_stored, moves, 0) AS blocking_migrations
FROM calls
"""

READ_MIGRANTS = f"""
SELECT m.*, requests, (SELECT max(migration_id) FROM migrations WHERE migrant_id = m.migrant_id) AS last_migration_id
FROM migrants m
JOIN (SELECT migrant_id, count(*) AS requests FROM {_distinct_calls_sql("read_migrant")} GROUP BY 1) USING (migrant_id)
"""

APPEND_TO_DATABASE = """
SELECT * FROM (
    SELECT migrant_id, destination_country_id, period_id, motive_id, migration_status, 'stored' AS batch,
        migration_id AS source_id
    FROM migrations
    UNION ALL
    SELECT migrant_id, country_id, period_id, motive_id, 'In transit', 'calls', call_id
    FROM change_calls WHERE proc = 'create_migration'
)
WHERE migrant_id IS NOT NULL AND destination_country_id IS NOT NULL AND period_id IS NOT NULL AND motive_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY migrant_id, destination_country_id, period_id ORDER BY batch = 'calls', source_id
) = 1
"""
