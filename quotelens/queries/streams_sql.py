"""DuckDB SQL equivalents of the final output tables of ``streams``."""

from quotelens.queries import fragments_sql as sql

STREAM_PHRASE_INGEST = """
SELECT DISTINCT * FROM phrases WHERE dialog_entityid IS NOT NULL AND text IS NOT NULL
"""

STREAM_TRANSCRIPTS = f"""
SELECT dialog_id, {sql.TRANSCRIPT} AS full_dialog_text, count(*) AS n_lines,
       max(loadedat) AS last_loadedat
FROM {sql.LINES} WHERE dialog_id IN {sql.ids(sql.IN_SEGMENT)} GROUP BY dialog_id
"""

STREAM_CALL_SESSIONS = f"""
WITH pauses AS (
    SELECT *, startedat - lag(startedat) OVER (PARTITION BY dialog_id ORDER BY startedat) AS pause
    FROM {sql.PHRASES_WITH_TEXT} WHERE dialog_id IS NOT NULL AND startedat IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 120 SECOND)
                  OVER (PARTITION BY dialog_id ORDER BY startedat) AS session_no
    FROM pauses
)
SELECT dialog_id, min(startedat) AS session_start, max(startedat) AS session_end,
       count(*) AS n_rows, sum(length(text))::BIGINT AS text_chars
FROM numbered GROUP BY dialog_id, session_no
"""

_TIMED_SPEECH = f"""(
    SELECT startedat::DATE AS said_on, speakertype, text, count(*) AS copies
    FROM {sql.PHRASES_WITH_TEXT} WHERE startedat IS NOT NULL GROUP BY 1, 2, 3
)"""

STREAM_TRAILING_WEEK_MENTIONS = f"""
SELECT said_on - days_back::INTEGER AS window_start, canonical AS competitor_bank,
       sum(copies)::BIGINT AS n_rows,
       sum(if(upper(speakertype) = 'CLIENT', copies, 0))::BIGINT AS n_client_rows
FROM (
    SELECT DISTINCT said_on, speakertype, text, copies, canonical
    FROM {sql.mentions(_TIMED_SPEECH)} WHERE kind = 'bank' AND canonical <> {sql.OWN_BANK}
), range(7) AS week(days_back)
GROUP BY 1, 2
"""

STREAM_CALLS_TO_QUOTES = sql.offline_model_quotes(
    f"dialog_id IN {sql.ids(sql.IN_SEGMENT)}"
)

STREAM_QUOTE_MART = f"SELECT * FROM {sql.typed_mart(sql.LATEST_ANSWERS)}"

STREAM_LATEST_PRICES = """
SELECT competitor_bank, transfer_country, first_run_date, run_date AS last_run_date,
       count(*) AS n_quotes, avg(transfer_commission) AS mean_commission,
       min(transfer_commission) AS min_commission
FROM (
    SELECT *, min(run_date) OVER offer AS first_run_date
    FROM quote_history WHERE transfer_commission BETWEEN 0 AND 100
    WINDOW offer AS (PARTITION BY competitor_bank, transfer_country)
    QUALIFY run_date = max(run_date) OVER offer
)
GROUP BY 1, 2, 3, 4
"""

STREAM_MODEL_HEALTH = """
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS n_requests,
       count(*) FILTER (coalesce(status_code >= 400, true)) AS n_failed,
       count(*) - count(status_code) AS n_timeouts,
       count(*) FILTER (status_code = 429) AS n_rate_limited, avg(latency_ms) AS mean_latency_ms,
       n_requests >= 5 AND n_failed > n_requests / 2 AS is_alarm
FROM http_exchanges GROUP BY 1
"""

STREAM_UNANSWERED_DIALOGS = f"""
SELECT object_id AS dialog_id, startedat, reply_id, asked_at AS answered_at,
       reply_id IS NULL AS is_overdue
FROM dialogs LEFT JOIN replies r
  ON r.dialog_id = object_id AND reply IS NOT NULL
 AND asked_at BETWEEN startedat AND startedat + INTERVAL 24 HOUR
WHERE {sql.IN_SEGMENT} AND startedat IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY asked_at, reply_id) = 1
"""
