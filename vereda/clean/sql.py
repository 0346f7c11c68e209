"""DuckDB reference queries for the cleaning jobs."""

from vereda import vocabulary
from vereda.clean.incidents import COUNT_COLUMNS, LABEL_COLUMNS
from vereda.extract.responses import DEMOGRAPHIC_COUNT_COLUMNS
from vereda.extract.sql import EXTRACT_COUNTRIES, EXTRACT_DEMOGRAPHICS
from vereda.functions.sql import decode, grouped_number, trim, whole, year

CLEAN_COUNTRIES = f"""
SELECT upper({trim("iso")}) AS iso, arg_min({trim("name")}, fetch_id) AS name,
    arg_min({trim("region")}, fetch_id) AS region, min(fetch_id) AS fetch_id, count(*) AS fetches
FROM ({EXTRACT_COUNTRIES}) GROUP BY 1
"""

CLEAN_DEMOGRAPHICS = rf"""
SELECT year, code AS iso_origin,
    array_to_string(
        list_transform(letters, lambda c, i: if(i > 1 AND regexp_matches(letters[i - 1], '\pL'), lower(c), upper(c))),
        ''
    ) AS origin,
    destination, {", ".join(f"coalesce({column}, 0) AS {column}" for column in DEMOGRAPHIC_COUNT_COLUMNS)}
FROM (
    SELECT *, upper({trim("iso_origin")}) AS code, regexp_extract_all({trim("origin")}, '(?s).') AS letters
    FROM ({EXTRACT_DEMOGRAPHICS}) WHERE year IS NOT NULL AND origin IS NOT NULL AND total > 0
)
QUALIFY row_number() OVER (PARTITION BY year, code ORDER BY fetch_id, page, position) = 1
"""

TYPED_STOCK = f"""
SELECT line_id, destination, origin, {year("year")} AS year, {grouped_number("total")} AS total,
    {grouped_number("male")} AS male, {grouped_number("female")} AS female
FROM migrant_stock
"""
CLEAN_STOCK = f"SELECT * FROM ({TYPED_STOCK}) WHERE destination IS NOT NULL AND year >= 2015 AND total IS NOT NULL"

SURVEY_DESTINATION = decode("p4_7c", vocabulary.DESTINATION_CODES, "Other")
SURVEY_MOTIVE = decode("p4_9", vocabulary.MOTIVE_CODES, "Other")
CLEAN_SURVEY = f"""
SELECT {decode("p4_6", vocabulary.SEX_CODES, "Other")} AS sex, 'Mexico' AS origin_country,
    {SURVEY_DESTINATION} AS destination_country, {SURVEY_MOTIVE} AS motive,
    {decode("p4_9", vocabulary.MOTIVE_CATEGORY_CODES, "Social")} AS category, 2000 + p4_8 AS year,
    {decode("tam_loc", vocabulary.SOCIOECONOMIC_LEVEL_CODES, "Middle")} AS socioeconomic_level,
    {decode("cond_resid", vocabulary.MIGRATION_STATUS_CODES, "Established")} AS status,
    min(answer_id) AS first_answer_id, count(*) AS answers
FROM survey_answers WHERE p4_8 BETWEEN 15 AND 24 GROUP BY ALL
"""

_TIDY_COLUMNS = [
    f"{year('incident_year')} AS incident_year",
    *(f"coalesce({whole(column)}, 0) AS {column}" for column in COUNT_COLUMNS),
    *(
        f"coalesce(nullif({trim(column)}, 'nan'), 'Unknown') AS {column}"
        for column in LABEL_COLUMNS
    ),
]
_TIDY_REPORTS = f"SELECT * EXCLUDE (received_at) REPLACE ({', '.join(_TIDY_COLUMNS)}) FROM incident_reports"
CLEAN_INCIDENTS = f"""
SELECT min(report_id) AS report_id, * EXCLUDE (report_id) FROM ({_TIDY_REPORTS})
WHERE incident_year BETWEEN 2014 AND 2024 GROUP BY ALL
"""

_RISK_TYPES = " ".join(
    f"WHEN regexp_matches(lower(cause), '{'|'.join(keywords)}') THEN '{risk_type}'"
    for risk_type, keywords in vocabulary.RISK_KEYWORDS.items()
)
DERIVE_RISKS = f"""
SELECT cause AS description, CASE {_RISK_TYPES} ELSE 'Physical' END AS type, min(report_id) AS first_report_id
FROM ({CLEAN_INCIDENTS}) WHERE cause NOT IN ('', 'Unknown') GROUP BY cause
"""

CLEANING_REPORT = f"""
WITH counts(feed, input_rows, incomplete, sound, kept) AS (
    SELECT 'stock', count(*), count(*) FILTER (destination IS NULL OR year IS NULL OR total IS NULL),
        (SELECT count(*) FROM ({CLEAN_STOCK})), (SELECT count(*) FROM ({CLEAN_STOCK}))
    FROM ({TYPED_STOCK})
    UNION ALL
    SELECT 'survey', count(*), count(*) FILTER (p4_8 IS NULL OR p4_8 = 0 OR p4_8 >= 99),
        count(*) FILTER (p4_8 BETWEEN 15 AND 24), (SELECT count(*) FROM ({CLEAN_SURVEY}))
    FROM survey_answers
    UNION ALL
    SELECT 'incidents', count(*), count(*) FILTER (incident_year IS NULL),
        count(*) FILTER (incident_year BETWEEN 2014 AND 2024), (SELECT count(*) FROM ({CLEAN_INCIDENTS}))
    FROM ({_TIDY_REPORTS})
)
SELECT feed, input_rows, incomplete, input_rows - incomplete - sound AS out_of_range, sound - kept AS repeated, kept
FROM counts
"""
