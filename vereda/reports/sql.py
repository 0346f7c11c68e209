"""DuckDB SQL equivalents of the report jobs, written against the stored tables."""

from vereda.functions.sql import divide_half_even, divide_half_up, quote_literals, trim
from vereda.vocabulary import ATOMIC_RISKS, FIRST_YEAR, LAST_YEAR

_TO_HOME = "m.destination_country_id IN (SELECT country_id FROM countries WHERE iso_code = 'MX')"

_MOTIVES = """
SELECT c.name AS category, o.name AS motive, count(*) AS total_migrations
FROM migrations m
JOIN catalog_entries o ON o.kind = 'motive' AND o.entry_id = m.motive_id
JOIN catalog_entries c ON c.kind = 'category' AND c.entry_id = o.parent_id
"""
TOP_MOTIVES = f"{_MOTIVES} GROUP BY ALL"
MOTIVES_TO_DESTINATION = f"{_MOTIVES} WHERE {_TO_HOME} GROUP BY ALL"

ORIGINS_TO_DESTINATION = f"""
SELECT c.name AS origin_country, r.name AS region, count(*) AS total_migrants
FROM migrations m
JOIN migrants p USING (migrant_id)
JOIN countries c ON c.country_id = p.origin_country_id
JOIN catalog_entries r ON r.kind = 'region' AND r.entry_id = c.region_id
WHERE {_TO_HOME}
GROUP BY ALL
"""

ORIGIN_COUNTRIES = """
SELECT c.name AS origin_country, c.iso_code, coalesce(r.name, 'Unknown') AS region,
    sum(s.total_migrants)::BIGINT AS total_migrants
FROM global_statistics s
JOIN countries c USING (country_id)
LEFT JOIN catalog_entries r ON r.kind = 'region' AND r.entry_id = c.region_id
WHERE s.source = 'UNHCR' AND c.name <> 'Mexico'
GROUP BY ALL
"""

INTERNATIONAL_COMPARISON = """
SELECT name AS destination_country, iso_code, year, total_migrants, world_percentage, source
FROM global_statistics JOIN countries USING (country_id)
"""

_LINKS = "FROM migration_links l JOIN catalog_entries e USING (kind, entry_id)"
_LINK_TO_HOME = (
    f"l.migration_id IN (SELECT migration_id FROM migrations m WHERE {_TO_HOME})"
)
_RISKS = f"SELECT e.type AS risk_type, e.name AS risk, count(*) AS cases {_LINKS} WHERE kind = 'risk'"
_IMPACTS = f"SELECT e.type AS impact_type, e.name AS impact, count(*) AS frequency {_LINKS} WHERE kind = 'impact'"
MIGRANT_RISKS = f"{_RISKS} GROUP BY ALL"
RISKS_TO_DESTINATION = f"{_RISKS} AND {_LINK_TO_HOME} GROUP BY ALL"
IMPACT_FREQUENCY = f"{_IMPACTS} GROUP BY ALL"
IMPACTS_TO_DESTINATION = f"{_IMPACTS} AND {_LINK_TO_HOME} GROUP BY ALL"

_PEOPLE = """
FROM migrations m
JOIN migrants p USING (migrant_id)
JOIN catalog_entries l ON l.kind = 'level' AND l.entry_id = p.socioeconomic_level_id
"""
DEMOGRAPHIC_PROFILE = f"SELECT sex, l.name AS socioeconomic_level, count(*) AS total {_PEOPLE} GROUP BY ALL"
DEMOGRAPHICS_TO_DESTINATION = f"""
SELECT sex, l.name AS socioeconomic_level,
    ({divide_half_up("10 * sum(age)", "count(age)")} * 0.1)::DECIMAL(11, 1) AS average_age, count(*) AS total
{_PEOPLE}
WHERE {_TO_HOME}
GROUP BY 1, 2
"""

_DATED = """
FROM migrations m
JOIN catalog_entries p ON p.kind = 'period' AND p.entry_id = m.period_id
JOIN countries c ON c.country_id = m.destination_country_id
"""
YEARLY_TRENDS = f"SELECT p.year, c.name AS destination_country, count(*) AS total_migrations {_DATED} GROUP BY ALL"
STATUS_DISTRIBUTION = f"""
SELECT *, ({divide_half_up("10000 * total", "sum(total) OVER place")} * 0.01)::DECIMAL(5, 2) AS percentage
FROM (SELECT c.name AS destination_country, p.year, migration_status, count(*) AS total {_DATED} GROUP BY ALL)
WINDOW place AS (PARTITION BY destination_country, year)
"""

MOTIVE_HIGHLIGHTS = f"""
WITH categories AS (
    SELECT category, sum(total_migrations)::BIGINT AS total, count(motive) AS motives, max(total_migrations) AS top,
        first(motive ORDER BY total_migrations DESC, motive) AS top_motive
    FROM ({TOP_MOTIVES}) GROUP BY category
)
SELECT category, total AS total_migrations, 100 * total / sum(total) OVER () AS share, motives, top_motive,
    100 * top / sum(total) OVER () AS top_motive_share,
    row_number() OVER (ORDER BY total DESC, category) = 1 AS leading_category,
    row_number() OVER (ORDER BY top DESC, category) = 1 AS has_leading_motive
FROM categories
"""

MOTIVES_RANKED = f"""
WITH scoped AS (SELECT unnest(['all', 'category']) AS scope, * FROM ({TOP_MOTIVES})),
ranked AS (
    SELECT *, (row_number() OVER (rivals ORDER BY total_migrations DESC, motive, category))::INT AS position,
        ({divide_half_even("1000 * total_migrations", "sum(total_migrations) OVER rivals")} * 0.1)::DECIMAL(4, 1) AS share
    FROM scoped
    WINDOW rivals AS (PARTITION BY scope, CASE scope WHEN 'category' THEN category END)
)
SELECT *, printf('%,d (%s%%)', total_migrations, share::VARCHAR) AS label FROM ranked
"""

SERIES = """
series AS (
    SELECT name AS country, year, total_migrants, world_percentage, source, contains(lower(name), 'mex') AS is_focus
    FROM global_statistics JOIN countries USING (country_id)
    WHERE total_migrants IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name, year ORDER BY total_migrants DESC, id) = 1
)
"""

_RANKED = f"""
WITH {SERIES},
ranked AS (
    SELECT *, (row_number() OVER (same_year ORDER BY total_migrants DESC, country))::INT AS position,
        count(*) OVER same_year AS countries_ranked,
        coalesce(100 * total_migrants::DOUBLE / nullif(sum(total_migrants) OVER same_year, 0), 0) AS share
    FROM series
    WINDOW same_year AS (PARTITION BY year)
)
"""

COUNTRY_YEAR_RANKING = f"""
{_RANKED} SELECT * EXCLUDE (is_focus), ln(1 + greatest(total_migrants, 0)) AS log_value FROM ranked
"""

TOP_DESTINATIONS = f"{_RANKED} SELECT year, position, country, total_migrants FROM ranked WHERE position <= 10"

FOCUS_OVERVIEW = f"""
{_RANKED},
overview AS (
    SELECT min(year) AS first_year, max(year) AS last_year, count(DISTINCT country) AS countries,
        (
            SELECT coalesce(sum(total), 0)::BIGINT
            FROM (SELECT sum(total_migrants) AS total FROM series WHERE is_focus GROUP BY year) WHERE total > 0
        ) AS cumulative_total,
        coalesce(max(year) FILTER (is_focus AND total_migrants > 0), max(year)) AS default_year
    FROM series HAVING count(*) > 0
)
SELECT *, coalesce((SELECT arg_min(share, position) FROM ranked WHERE is_focus AND year = default_year), 0)
    AS default_share
FROM overview
"""

FOCUS_BY_YEAR = f"""
{_RANKED}
SELECT year, country, total_migrants, position, countries_ranked, share,
    nullif(greatest(sum(total_migrants) OVER (PARTITION BY year), 0), 0)::BIGINT AS trend_total
FROM ranked WHERE is_focus
QUALIFY position = min(position) OVER (PARTITION BY year) AND total_migrants > 0
"""

PEER_EVOLUTION = f"""
WITH {SERIES}
SELECT country, year, total_migrants, is_focus FROM series
WHERE country IN (SELECT country FROM series WHERE is_focus ORDER BY total_migrants DESC, country LIMIT 1)
    OR country IN (
        SELECT country FROM series WHERE NOT is_focus GROUP BY 1 ORDER BY sum(total_migrants) DESC, country LIMIT 3
    )
"""

_YEAR_CELLS = ", ".join(
    f"coalesce(max(total_migrants) FILTER (year = {year}), 0) AS y{year}"
    for year in range(FIRST_YEAR, LAST_YEAR + 1)
)
COUNTRY_YEAR_MATRIX = f"""
WITH {SERIES} SELECT country, {_YEAR_CELLS} FROM series WHERE year BETWEEN 2015 AND 2024 GROUP BY country
"""

_SUMMARY = """
count(*) AS years, sum(total_migrants)::BIGINT AS total_migrants,
(sum(total_migrants) // count(*))::BIGINT AS mean_migrants, max(total_migrants) AS peak_migrants,
first(year ORDER BY total_migrants DESC, year) AS peak_year, avg(coalesce(world_percentage, 0)) AS mean_share,
coalesce(100 * (arg_max(total_migrants, year) / nullif(arg_min(total_migrants, year), 0) - 1), 0) AS growth_pct
"""
COUNTRY_SUMMARY = (
    f"WITH {SERIES} SELECT country, {_SUMMARY} FROM series GROUP BY country"
)

_ORIGINS = """
WITH origins AS (
    SELECT *, (row_number() OVER (ORDER BY total_migrants DESC, origin_country))::INT AS position
    FROM (
        SELECT name AS origin_country, sum(coalesce(total_migrants, 0))::BIGINT AS total_migrants
        FROM global_statistics JOIN countries USING (country_id)
        WHERE source = 'UNHCR' AND name <> 'Mexico' GROUP BY name
    )
)
"""

ORIGINS_RANKED = f"""
{_ORIGINS},
shown AS (
    SELECT a.origin_country, count(*) AS countries_shown, sum(b.total_migrants)::BIGINT AS total_shown,
        coalesce(100 * max(b.total_migrants)::DOUBLE / nullif(sum(b.total_migrants), 0), 0) AS leader_share
    FROM origins a JOIN origins b ON b.total_migrants >= a.total_migrants GROUP BY 1
)
SELECT origins.*, position <= 6 AS in_top, lower(origin_country) = 'cuba' AS is_peer,
    coalesce(100 * total_migrants::DOUBLE / nullif(sum(total_migrants) OVER (), 0), 0) AS share,
    countries_shown, total_shown, leader_share
FROM origins JOIN shown USING (origin_country)
"""

ORIGIN_MAP = f"{_ORIGINS} SELECT *, ln(1 + greatest(total_migrants, 0)) AS map_value FROM origins"

ORIGIN_EVOLUTION = f"""
{_ORIGINS}
SELECT id, origin_country, position, year, s.total_migrants, source
FROM global_statistics s JOIN countries c USING (country_id) JOIN origins ON origin_country = c.name
WHERE position <= 5 AND s.total_migrants IS NOT NULL
"""

_ATOMS = f"""
labels AS (
    SELECT *, list_filter([{quote_literals(ATOMIC_RISKS)}], lambda atom: contains(risk, atom)) AS atoms FROM ({MIGRANT_RISKS})
),
atom_totals AS (
    SELECT atom AS risk, coalesce(sum(cases), 0)::BIGINT AS cases,
        coalesce(sum(cases) FILTER (len(atoms) > 1), 0)::BIGINT AS combo_cases
    FROM (SELECT unnest([{quote_literals(ATOMIC_RISKS)}]) AS atom) LEFT JOIN labels ON contains(labels.risk, atom)
    GROUP BY atom
)
"""

ATOMIC_RISK_TOTALS = f"""
WITH {_ATOMS}
SELECT risk, left({trim("split_part(risk, '/', 1)")}, 24) AS short_label, cases, combo_cases,
    (row_number() OVER (ORDER BY cases DESC, risk))::INT AS position
FROM atom_totals
"""

RISK_HIGHLIGHTS = f"""
WITH {_ATOMS}
SELECT coalesce(sum(cases), 0)::BIGINT AS total_cases,
    coalesce(sum(cases) FILTER (len(atoms) <= 1), 0)::BIGINT AS single_cases,
    total_cases - single_cases AS combined_cases,
    coalesce(100 * combined_cases / nullif(total_cases, 0), 0) AS combined_share,
    (SELECT first(risk ORDER BY cases DESC, risk) FROM atom_totals) AS top_risk,
    (SELECT max(cases) FROM atom_totals) AS top_risk_cases
FROM labels
"""

RISK_ROWS = f"""
WITH {_ATOMS},
kinds AS (SELECT risk_type, risk, if(len(atoms) > 1, 'Combined', 'Single') AS kind, cases FROM labels WHERE atoms <> [])
SELECT *,
    ({divide_half_even("1000 * cases", "sum(cases) OVER (PARTITION BY view_mode)")} * 0.1)::DECIMAL(4, 1) AS share,
    if(length(risk) > 55, left(risk, 55) || '...', risk) AS short_label
FROM (SELECT unnest(['All', kind]) AS view_mode, * FROM kinds)
"""

_PAIR = """
pair AS (
    SELECT side, s.* FROM global_statistics s
    JOIN countries c USING (country_id)
    JOIN (VALUES ('focus', 'mexico'), ('peer', 'cuba')) sides(side, fragment) ON contains(lower(c.name), fragment)
    WHERE total_migrants IS NOT NULL
),
pair_series AS (
    SELECT side, year, total_migrants, coalesce(world_percentage, 0)::DOUBLE AS world_percentage FROM pair
    QUALIFY row_number() OVER (PARTITION BY side, year ORDER BY total_migrants DESC, id) = 1
)
"""
_BOTH_SIDES = "(SELECT count(DISTINCT side) FROM pair) = 2"

PAIR_HEADLINE = f"""
WITH {_PAIR},
readings AS (
    SELECT *, year = max(year) OVER () AS is_last, if(side = 'focus', total_migrants, 0) AS focus FROM (
        SELECT 'sum' AS combine, side, year, total_migrants FROM pair
        UNION ALL SELECT 'largest', side, year, total_migrants FROM pair_series
    )
)
SELECT combine, sum(focus)::BIGINT AS focus_total, sum(total_migrants - focus)::BIGINT AS peer_total,
    if(peer_total > focus_total, 'peer', 'focus') AS larger, focus_total / nullif(peer_total, 0) AS ratio,
    100 * focus_total::DOUBLE / nullif(focus_total + peer_total, 0) AS focus_share,
    100 * sum(focus) FILTER (is_last) / nullif(sum(total_migrants) FILTER (is_last), 0) AS last_year_focus_share,
    max(year) - min(year) + 1 AS years_compared,
    (
        SELECT coalesce(sum(total_migrants), 0)::BIGINT FROM global_statistics JOIN countries USING (country_id)
        WHERE source = 'UNHCR' AND lower(name) = 'cuba'
    ) AS peer_arrivals
FROM readings WHERE {_BOTH_SIDES} GROUP BY combine
"""

PAIR_EVOLUTION = f"""
WITH {_PAIR}
SELECT *, (sum(total_migrants) OVER so_far)::BIGINT AS running_total,
    sum(world_percentage) OVER so_far AS running_share, greatest(world_percentage, 0.01) AS bubble_size,
    CASE WHEN coalesce(lag(total_migrants) OVER so_far, total_migrants) = total_migrants THEN 0
        ELSE 100 * (total_migrants / nullif(lag(total_migrants) OVER so_far, 0) - 1) END AS change_pct
FROM pair_series
WINDOW so_far AS (PARTITION BY side ORDER BY year)
"""

PAIR_SUMMARY = f"WITH {_PAIR} SELECT side, {_SUMMARY} FROM pair_series GROUP BY side"

PAIR_YEAR_MATRIX = f"""
WITH {_PAIR} SELECT side, {_YEAR_CELLS} FROM pair_series WHERE year BETWEEN 2015 AND 2024 GROUP BY side
"""

PAIR_YEARLY_GAP = f"""
WITH {_PAIR}
SELECT year::INT AS year, coalesce(max(total_migrants) FILTER (side = 'focus'), 0) AS focus_value,
    coalesce(max(total_migrants) FILTER (side = 'peer'), 0) AS peer_value, focus_value - peer_value AS gap,
    count(side) > 0 AS reported
FROM (SELECT unnest(generate_series(min(year), max(year))) AS year FROM pair) LEFT JOIN pair USING (year)
WHERE {_BOTH_SIDES} GROUP BY year
"""

PAIR_RISK_PROFILE = f"""
WITH {_ATOMS}, {_PAIR},
volumes AS (
    SELECT *, (SELECT sum(total_migrants) FROM pair WHERE side = 'focus') AS focus,
        (SELECT coalesce(sum(total_migrants), 0) FROM pair WHERE side = 'peer') AS peer
    FROM atom_totals
)
SELECT risk, cases AS focus_cases, coalesce({divide_half_even("cases * peer", "focus")}, cases) AS peer_cases FROM volumes
"""

_EXPORTED = {
    "vw_top_motives": (TOP_MOTIVES, "total_migrations"),
    "vw_origin_countries": (ORIGIN_COUNTRIES, "total_migrants"),
    "vw_international_comparison": (INTERNATIONAL_COMPARISON, "total_migrants"),
    "vw_migrant_risks": (MIGRANT_RISKS, "cases"),
    "vw_impacts_on_mexico": (IMPACT_FREQUENCY, "frequency"),
    "vw_demographic_profile": (DEMOGRAPHIC_PROFILE, "total"),
}
EXPORT_VIEWS = " UNION ALL ".join(
    f"""SELECT '{name}' AS view_name, true AS ok, count(*) AS row_count,
        coalesce(sum({measure}), 0)::BIGINT AS measure_sum FROM ({view_sql})"""
    for name, (view_sql, measure) in _EXPORTED.items()
)

HEADLINE_KPIS = f"""
SELECT (SELECT coalesce(sum(total_migrations), 0)::BIGINT FROM ({TOP_MOTIVES})) AS total_migrations,
    (SELECT count(DISTINCT origin_country) FROM ({ORIGIN_COUNTRIES})) AS origin_countries,
    (SELECT count(*) FROM ({INTERNATIONAL_COMPARISON})) AS comparison_rows,
    (SELECT count(*) {_LINKS} WHERE kind = 'risk') AS risk_cases,
    (SELECT count(*) {_LINKS} WHERE kind = 'impact') AS impact_records
"""

MIGRATION_FLOWS = """
SELECT year, origin.name AS origin_country, destination.name AS destination_country,
    count(DISTINCT (migrant_id, destination_country_id)) AS people, count(*) AS migrations,
    count(*) FILTER (migration_status IN ('Returned', 'Deported')) AS ended
FROM migrations JOIN migrants USING (migrant_id)
JOIN catalog_entries ON kind = 'period' AND entry_id = period_id AND year IS NOT NULL
JOIN countries origin ON origin.country_id = origin_country_id
JOIN countries destination ON destination.country_id = destination_country_id
GROUP BY ALL
"""

ONWARD_MOVES = """
WITH stays AS (
    SELECT migrant_id, year, arg_max(destination_country_id, migration_id) AS country_id
    FROM migrations JOIN catalog_entries ON kind = 'period' AND entry_id = period_id AND year IS NOT NULL
    GROUP BY ALL
)
SELECT later.year, previous.name AS previous_country, destination.name AS destination_country, count(*) AS people
FROM stays later ASOF JOIN stays earlier ON later.migrant_id = earlier.migrant_id AND later.year > earlier.year
JOIN countries previous ON previous.country_id = earlier.country_id
JOIN countries destination ON destination.country_id = later.country_id
WHERE later.country_id <> earlier.country_id
GROUP BY ALL
"""

EXPORT_MIGRATION_VIEWS = f"""
SELECT 'vw_top_motives' AS view_name, category, motive, total_migrations AS total FROM ({TOP_MOTIVES})
UNION ALL BY NAME
SELECT 'vw_yearly_trends' AS view_name, year, destination_country, total_migrations AS total FROM ({YEARLY_TRENDS})
UNION ALL BY NAME
SELECT 'vw_status_distribution' AS view_name, * FROM ({STATUS_DISTRIBUTION})
"""
