"""DuckDB reference queries for the analytics jobs that have exact results."""

from vereda.clean.sql import (
    CLEAN_DEMOGRAPHICS,
    CLEAN_INCIDENTS,
    CLEAN_STOCK,
    SURVEY_DESTINATION,
    SURVEY_MOTIVE,
)
from vereda.functions.sql import quote_literals, trim
from vereda.reports.sql import SERIES
from vereda.vocabulary import ATOMIC_RISKS

CORRIDORS = f"""
SELECT {trim("destination")} AS destination, {trim("origin")} AS origin, year,
    arg_min(trunc(abs(total))::BIGINT, line_id) AS stock
FROM ({CLEAN_STOCK}) WHERE {trim("destination")} <> '' AND {trim("origin")} <> '' GROUP BY 1, 2, 3
"""

CORRIDOR_BALANCE = f"""
WITH corridors AS ({CORRIDORS}),
outward AS (SELECT origin AS place_a, destination AS place_b, year, stock FROM corridors WHERE origin < destination),
back AS (SELECT destination AS place_a, origin AS place_b, year, stock FROM corridors WHERE origin > destination)
SELECT place_a, place_b, year, coalesce(outward.stock, 0) AS a_to_b, coalesce(back.stock, 0) AS b_to_a,
    a_to_b - b_to_a AS net, outward.stock IS NOT NULL AND back.stock IS NOT NULL AS both_reported
FROM outward FULL JOIN back USING (place_a, place_b, year)
"""

CORRIDOR_GROWTH = f"""
SELECT *, row_number() OVER (PARTITION BY destination, year ORDER BY stock DESC, origin) AS position,
    100 * stock::DOUBLE / nullif(sum(stock) OVER (PARTITION BY destination, year), 0) AS share,
    CASE WHEN coalesce(lag(stock) OVER corridor, stock) = stock THEN 0
        ELSE 100 * (stock / nullif(lag(stock) OVER corridor, 0) - 1) END AS change_pct
FROM ({CORRIDORS})
WINDOW corridor AS (PARTITION BY destination, origin ORDER BY year)
"""

WEIGHTED_SURVEY_ESTIMATES = f"""
WITH cells AS (
    SELECT p4_8 + if(p4_8 <= 24, 2000, 1900) AS year, {SURVEY_DESTINATION} AS destination_country,
        {SURVEY_MOTIVE} AS motive, count(*) AS answers, sum(fac_hog)::BIGINT AS people,
        100 * sum(if(cond_resid = 2, fac_hog, 0)) / sum(fac_hog) FILTER (cond_resid IN (1, 2)) AS returned_pct
    FROM survey_answers WHERE fac_hog > 0 AND p4_8 <> 0 AND p4_8 < 99 GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (returned_pct), 100 * people / sum(people) OVER (PARTITION BY year, destination_country) AS share,
    returned_pct
FROM cells
"""

ROUTE_RISK_TOLLS = f"""
WITH incidents AS (
    SELECT *, list_filter([{quote_literals(ATOMIC_RISKS)}], lambda atom: contains(cause, atom)) AS atoms,
        sum(dead_and_missing) OVER (PARTITION BY route, incident_year) AS overall
    FROM ({CLEAN_INCIDENTS})
)
SELECT route, incident_year, risk, count(*) AS incidents, sum(dead_and_missing)::BIGINT AS toll,
    100 * toll::DOUBLE / nullif(any_value(overall), 0) AS toll_share
FROM (SELECT *, unnest(if(atoms = [], ['Other'], atoms)) AS risk FROM incidents) GROUP BY 1, 2, 3
"""

FORECAST_COUNTRY_TOTALS = f"""
WITH {SERIES},
lines AS (
    SELECT country, count(*) AS years, regr_slope(total_migrants, year) AS slope,
        avg(year) AS mean_year, avg(total_migrants) AS mean_total, (SELECT max(year) + 1 FROM series) AS forecast_year
    FROM series GROUP BY country HAVING count(*) >= 3
)
SELECT country, years, slope, forecast_year, greatest(mean_total + slope * (forecast_year - mean_year), 0) AS forecast
FROM lines
"""

ASYLUM_AGE_PROFILE = f"""
WITH cells AS (
    SELECT year, iso_origin, total, cell.*
    FROM ({CLEAN_DEMOGRAPHICS}), LATERAL (VALUES
        ('Female', '0-4', f_0_4), ('Female', '5-11', f_5_11), ('Female', '12-17', f_12_17),
        ('Female', '18-59', f_18_59), ('Female', '60+', f_60),
        ('Female', 'Unknown', f_total - f_0_4 - f_5_11 - f_12_17 - f_18_59 - f_60),
        ('Male', '0-4', m_0_4), ('Male', '5-11', m_5_11), ('Male', '12-17', m_12_17),
        ('Male', '18-59', m_18_59), ('Male', '60+', m_60),
        ('Male', 'Unknown', m_total - m_0_4 - m_5_11 - m_12_17 - m_18_59 - m_60),
        ('Unknown', 'Unknown', total - f_total - m_total)
    ) AS cell (sex, age_band, people)
)
SELECT year, iso_origin, sex, age_band, people, people::DOUBLE * 100 / total AS share FROM cells
UNION ALL
SELECT year, NULL, sex, age_band, sum(people)::BIGINT, sum(people)::DOUBLE * 100 / sum(total)
FROM cells GROUP BY year, sex, age_band
"""
