"""DuckDB reference queries for the jobs that process API responses."""

from vereda.extract.responses import DEMOGRAPHIC_COUNT_COLUMNS
from vereda.functions.sql import number, whole, year

_REQUESTS_CTE = f"""
WITH answers AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS doc FROM api_responses WHERE page >= 1
    QUALIFY row_number() OVER (PARTITION BY api, fetch_id, page ORDER BY response_id) = 1
),
judged AS (
    SELECT *, coalesce(json_array_length(doc, '$.items'), 0) AS items,
        CASE WHEN status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN coalesce(json_type(doc), '') NOT IN ('ARRAY', 'OBJECT') THEN 'bad_body'
            WHEN api <> 'demographics' THEN 'last'
            WHEN items = 0 THEN 'empty'
            WHEN page >= coalesce({number("doc ->> '$.maxPages'")}, 1) THEN 'last'
            WHEN page = 50 THEN 'limit'
            ELSE 'more' END AS outcome
    FROM answers
),
requests AS (
    SELECT * FROM judged j WHERE page - 1 = (
        SELECT count(*) FROM judged e
        WHERE e.api = j.api AND e.fetch_id = j.fetch_id AND e.page < j.page AND e.outcome = 'more'
    )
),
pages AS (SELECT * FROM requests WHERE outcome IN ('last', 'limit', 'more'))
"""


def _unnest_items_sql(api: str, json_path: str) -> str:
    items = f"json_extract(doc, '{json_path}[*]')"
    return f"""(
        SELECT *, unnest({items}) AS item, generate_subscripts({items}, 1)::INT AS position
        FROM pages WHERE api = '{api}'
    )"""


FETCH_API_PAGES = f"""
{_REQUESTS_CTE}
SELECT api, fetch_id, page, response_id, outcome,
    if(api = 'demographics' AND outcome IN ('last', 'limit', 'more'), items, 0)::INT AS item_count
FROM requests
"""

EXTRACT_COUNTRIES = f"""
{_REQUESTS_CTE}
SELECT fetch_id, request_key AS iso, doc ->> '$[0].name.common' AS name,
    coalesce(doc ->> '$[0].region', 'Unknown') AS region
FROM pages WHERE api = 'country' AND name IS NOT NULL
"""

EXTRACT_NET_MIGRATION = f"""
{_REQUESTS_CTE}
SELECT fetch_id, position, request_key AS iso, item ->> '$.country.value' AS country,
    try_cast(item ->> '$.date' AS INT) AS year, round_even({number("item ->> '$.value'")}, 0)::BIGINT AS net_migration
FROM {_unnest_items_sql("indicator", "$[1]")}
WHERE regexp_full_match(item ->> '$.date', '201[5-9]|202[0-3]') AND net_migration IS NOT NULL
"""

_COUNT_EXPRESSIONS = ", ".join(
    whole(f"coalesce(item ->> '$.{col_name}', '0')") + f" AS {col_name}"
    for col_name in DEMOGRAPHIC_COUNT_COLUMNS
)
EXTRACT_DEMOGRAPHICS = f"""
{_REQUESTS_CTE}
SELECT fetch_id, page, position, {year("item ->> '$.year'")} AS year,
    coalesce(item ->> '$.coo_name', request_name) AS origin, coalesce(item ->> '$.coo', request_key) AS iso_origin,
    coalesce(item ->> '$.coa_name', 'Mexico') AS destination, {_COUNT_EXPRESSIONS}
FROM {_unnest_items_sql("demographics", "$.items")}
"""
