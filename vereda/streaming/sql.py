"""DuckDB reference queries that compute the streaming jobs' final results over the full input."""

from vereda.clean.sql import CLEAN_INCIDENTS, CLEAN_SURVEY
from vereda.functions.sql import quote_literals
from vereda.vocabulary import STATUSES

STREAM_INCIDENT_TOLLS = f"""
SELECT incident_year, incident_region, count(*) AS incidents, sum(dead)::BIGINT AS dead,
    sum(missing)::BIGINT AS missing, sum(survivors)::BIGINT AS survivors
FROM ({CLEAN_INCIDENTS}) GROUP BY 1, 2
"""

STREAM_MIGRATION_STATUS = f"""
SELECT migration_id, m.migration_status AS stored_status, c.migration_status, call_id AS last_call_id,
    called_at AS changed_at
FROM change_calls c JOIN migrations m USING (migration_id)
WHERE proc = 'update_migration' AND (c.migration_status IS NULL OR c.migration_status IN ({quote_literals(STATUSES)}))
QUALIFY row_number() OVER (PARTITION BY migration_id ORDER BY call_id DESC) = 1
"""

STREAM_CALL_ACTIVITY = """
SELECT to_timestamp(floor(epoch_us(called_at) / 3600e6) * 3600) AS hour_start, proc, count(DISTINCT call_id) AS calls,
    count(DISTINCT db_user) AS users, max(called_at) AS last_called_at
FROM change_calls GROUP BY 1, 2
"""

STREAM_SURVEY_MOTIVES = f"""
SELECT category, motive, count(*) AS profiles, sum(answers)::BIGINT AS answers FROM ({CLEAN_SURVEY}) GROUP BY 1, 2
"""
