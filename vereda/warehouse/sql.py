"""DuckDB reference queries that define the expected output of the warehouse jobs."""

from vereda.functions.sql import quote_literals, trim
from vereda.vocabulary import IMPACT_TYPES, RISK_TYPES, SEXES, STATUSES


def entries(kind: str) -> str:
    return f"(SELECT entry_id FROM catalog_entries WHERE kind = '{kind}')"


def entry_id_subquery(kind: str, name: str) -> str:
    return f"(SELECT max(entry_id) FROM catalog_entries e WHERE kind = '{kind}' AND {trim('e.name')} = {name})"


def country_id_subquery(name: str) -> str:
    return f"(SELECT max(country_id) FROM countries c WHERE lower({trim('c.name')}) = lower({name}))"


COUNTRY_IDS = "(SELECT country_id FROM countries)"
HOME_COUNTRY_ID = country_id_subquery("'Mexico'")
DEFAULT_LEVEL_ID = entry_id_subquery("level", "'Middle'")


def _orphan_key_predicate(column: str, parent_ids: str) -> str:
    return f"{column} IS NOT NULL AND {column} NOT IN {parent_ids}"


def _duplicate_key_predicate(key: str, row_id: str) -> str:
    return f"row_number() OVER (PARTITION BY {key} ORDER BY {row_id}) > 1"


_SHORT_NAME_KIND_PREDICATE = "kind IN ('region', 'level', 'category')"
_MAX_NAME_LENGTH_EXPR = f"""
CASE WHEN {_SHORT_NAME_KIND_PREDICATE} THEN 100 WHEN kind = 'motive' THEN 150 WHEN kind IN ('risk', 'impact') THEN 250 END
"""
_VIOLATION_RULES = {
    ("countries", "country_id"): [
        ("length", "name", "length(name) > 150"),
        ("length", "iso_code", "length(iso_code) > 10"),
        ("unique", "name", _duplicate_key_predicate("lower(name)", "country_id")),
        (
            "unique",
            "iso_code",
            f"iso_code IS NOT NULL AND {_duplicate_key_predicate('lower(iso_code)', 'country_id')}",
        ),
        (
            "foreign_key",
            "region_id",
            _orphan_key_predicate("region_id", entries("region")),
        ),
    ],
    ("catalog_entries", "entry_id"): [
        ("not_null", "name", f"name IS NULL AND {_MAX_NAME_LENGTH_EXPR} IS NOT NULL"),
        ("not_null", "type", "type IS NULL AND kind IN ('risk', 'impact')"),
        ("not_null", "year", "year IS NULL AND kind = 'period'"),
        (
            "enum",
            "type",
            f"kind = 'risk' AND type NOT IN ({quote_literals(RISK_TYPES)})",
        ),
        (
            "enum",
            "type",
            f"kind = 'impact' AND type NOT IN ({quote_literals(IMPACT_TYPES)})",
        ),
        ("length", "name", f"length(name) > {_MAX_NAME_LENGTH_EXPR}"),
        (
            "unique",
            "name",
            f"{_SHORT_NAME_KIND_PREDICATE} AND name IS NOT NULL AND {_duplicate_key_predicate('kind, lower(name)', 'entry_id')}",
        ),
        (
            "foreign_key",
            "parent_id",
            f"kind = 'motive' AND {_orphan_key_predicate('parent_id', entries('category'))}",
        ),
    ],
    ("migrants", "migrant_id"): [
        ("check", "age", "age < 0"),
        ("enum", "sex", f"sex NOT IN ({quote_literals(SEXES)})"),
        (
            "foreign_key",
            "origin_country_id",
            _orphan_key_predicate("origin_country_id", COUNTRY_IDS),
        ),
        (
            "foreign_key",
            "socioeconomic_level_id",
            _orphan_key_predicate("socioeconomic_level_id", entries("level")),
        ),
    ],
    ("migrations", "migration_id"): [
        (
            "enum",
            "migration_status",
            f"migration_status NOT IN ({quote_literals(STATUSES)})",
        ),
        (
            "unique",
            "migrant_id",
            _duplicate_key_predicate(
                "migrant_id, destination_country_id, period_id", "migration_id"
            ),
        ),
        (
            "foreign_key",
            "migrant_id",
            _orphan_key_predicate("migrant_id", "(SELECT migrant_id FROM migrants)"),
        ),
        (
            "foreign_key",
            "destination_country_id",
            _orphan_key_predicate("destination_country_id", COUNTRY_IDS),
        ),
        (
            "foreign_key",
            "motive_id",
            _orphan_key_predicate("motive_id", entries("motive")),
        ),
        (
            "foreign_key",
            "period_id",
            _orphan_key_predicate("period_id", entries("period")),
        ),
    ],
    ("migration_links", "link_id"): [
        (
            "unique",
            "migration_id",
            _duplicate_key_predicate("migration_id, kind, entry_id", "link_id"),
        ),
        (
            "foreign_key",
            "migration_id",
            _orphan_key_predicate(
                "migration_id", "(SELECT migration_id FROM migrations)"
            ),
        ),
        (
            "foreign_key",
            "entry_id",
            "entry_id NOT IN (SELECT entry_id FROM catalog_entries WHERE kind = t.kind)",
        ),
    ],
    ("global_statistics", "id"): [
        ("length", "source", "length(source) > 100"),
        ("foreign_key", "country_id", _orphan_key_predicate("country_id", COUNTRY_IDS)),
    ],
}
CHECK_CONSTRAINTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, row_id, '{rule}' AS rule, '{column}' AS column_name
        FROM (SELECT {key} AS row_id, {condition} AS broken FROM {table} t) WHERE broken"""
    for (table, key), checks in _VIOLATION_RULES.items()
    for rule, column, condition in checks
)

REPAIR_MIGRANTS = f"""
WITH repaired AS (
    SELECT migrant_id, if(age BETWEEN 0 AND 120, age, 28) AS age,
        if({trim("sex")} IN ({quote_literals(SEXES)}), {trim("sex")}, 'Other') AS sex,
        if(origin_country_id IN {COUNTRY_IDS}, origin_country_id, {HOME_COUNTRY_ID}) AS origin_country_id,
        if(socioeconomic_level_id IN {entries("level")}, socioeconomic_level_id, {DEFAULT_LEVEL_ID})
            AS socioeconomic_level_id
    FROM migrants
)
SELECT r.*, (r.age IS DISTINCT FROM m.age)::INT + (r.sex IS DISTINCT FROM m.sex)::INT
    + (r.origin_country_id IS DISTINCT FROM m.origin_country_id)::INT
    + (r.socioeconomic_level_id IS DISTINCT FROM m.socioeconomic_level_id)::INT AS repairs
FROM repaired r JOIN migrants m USING (migrant_id)
"""

LATEST_MIGRATION = """
SELECT migrant_id, migration_id, c.name AS destination_country, p.year, migration_status,
    count(*) OVER (PARTITION BY migrant_id) AS migrations
FROM migrations m
LEFT JOIN countries c ON c.country_id = m.destination_country_id
LEFT JOIN catalog_entries p ON p.kind = 'period' AND p.entry_id = m.period_id
QUALIFY migration_id = max(migration_id) OVER (PARTITION BY migrant_id)
"""

FIRST_MIGRATIONS = """
SELECT migration_id, (row_number() OVER (ORDER BY migration_id))::INT AS position
FROM migrations QUALIFY position <= 5000
"""

COMPACT_STATISTICS = "SELECT min(id) AS id, * EXCLUDE (id), count(*) AS copies FROM global_statistics GROUP BY ALL"

COPY_THROUGH_DATABASE = "SELECT * FROM global_statistics"

_COLLECTIONS = {
    ("countries", "country_id"): "'countries'",
    ("migrants", "migrant_id"): "'migrants'",
    ("migrations", "migration_id"): "'migrations'",
    ("global_statistics", "id"): "'global_statistics'",
    (
        "migration_links",
        "link_id",
    ): "CASE WHEN kind IN ('risk', 'impact') THEN 'migration_' || kind END",
    (
        "catalog_entries",
        "entry_id",
    ): """CASE WHEN kind = 'level' THEN 'socioeconomic_levels'
        WHEN kind = 'category' THEN 'motive_categories'
        WHEN kind IN ('region', 'motive', 'period', 'risk', 'impact') THEN kind || 's' END""",
}
_DOCUMENTS_QUERY = " UNION ALL ".join(
    f"""SELECT {collection} AS collection, {key} AS id, len(fields) - list_count(fields) AS nulls
        FROM (SELECT *, json_extract_string(to_json(t), '$.*') AS fields FROM {table} t)"""
    for (table, key), collection in _COLLECTIONS.items()
)
EXPORT_DOCUMENTS = f"""
SELECT collection, count(*) AS documents, min(id) AS min_id, max(id) AS max_id, sum(nulls)::BIGINT AS null_fields
FROM ({_DOCUMENTS_QUERY}) WHERE collection IS NOT NULL GROUP BY collection
"""


def _linked_names_subquery(kind: str) -> str:
    return f"""coalesce((
        SELECT list_sort(list(DISTINCT e.name))
        FROM migration_links l JOIN catalog_entries e USING (kind, entry_id)
        WHERE l.migration_id = m.migration_id AND kind = '{kind}' AND e.name IS NOT NULL
    ), [])"""


BUILD_MIGRATION_FACTS = f"""
SELECT m.migration_id, m.migrant_id, period.year, m.migration_status, destination.name AS destination_country,
    motive.name AS motive, category.name AS category, p.sex, p.age, level.name AS socioeconomic_level,
    origin.name AS origin_country, area.name AS origin_region,
    {_linked_names_subquery("risk")} AS risks, {_linked_names_subquery("impact")} AS impacts
FROM migrations m
LEFT JOIN migrants p ON p.migrant_id = m.migrant_id
LEFT JOIN countries destination ON destination.country_id = m.destination_country_id
LEFT JOIN countries origin ON origin.country_id = p.origin_country_id
LEFT JOIN catalog_entries period ON period.kind = 'period' AND period.entry_id = m.period_id
LEFT JOIN catalog_entries motive ON motive.kind = 'motive' AND motive.entry_id = m.motive_id
LEFT JOIN catalog_entries category ON category.kind = 'category' AND category.entry_id = motive.parent_id
LEFT JOIN catalog_entries level ON level.kind = 'level' AND level.entry_id = p.socioeconomic_level_id
LEFT JOIN catalog_entries area ON area.kind = 'region' AND area.entry_id = origin.region_id
"""
