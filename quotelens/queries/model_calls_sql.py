"""DuckDB SQL equivalents of the queries in ``model_calls``."""

from quotelens.queries import fragments_sql as sql

PROMPT_RENDER = f"""
SELECT dialog_id, template_name, prompt, prompt_chars FROM {sql.prompts(sql.IN_LAST_WEEK)}
"""

CHAT_REQUEST_BATCHES = f"""
SELECT dialog_id, (row_number() OVER (ORDER BY dialog_id) - 1) // 1000 AS batch_no, prompt_chars,
       request
FROM {sql.prompts(sql.IN_LAST_WEEK)} WHERE template_name = 'quotes_full'
"""

CHAT_RESPONSE_UNWRAP = f"""
SELECT exchange_id, dialog_id,
       CASE WHEN status_code IS NULL THEN 'no_response' WHEN status_code >= 400 THEN 'http_error'
            WHEN reply IS NOT NULL THEN 'ok' ELSE 'bad_body' END AS outcome,
       reply, finish_reason, error_text
FROM {sql.parse_chat_responses("http_exchanges")}
"""

MODEL_CALL_RETRIES = f"""
SELECT dialog_id, attempts, coalesce(status_code < 400, false) AS succeeded,
       status_code AS last_status, CASE WHEN succeeded THEN body END AS response_body,
       CASE WHEN NOT succeeded THEN body END AS error_text, total_latency_ms
FROM {sql.last_attempts(4)}
"""

MODEL_REASK_UNTIL_PARSED = f"""
SELECT dialog_id, attempts, reply_id, status, n_records
FROM (
    SELECT *, count(*) OVER (PARTITION BY dialog_id) AS n_logged,
           (row_number() OVER (PARTITION BY dialog_id ORDER BY asked_at, reply_id))::INTEGER
               AS attempts
    FROM {sql.parse_replies(sql.DISTINCT_REPLIES)}
)
WHERE status IN ('ok', 'no_data') OR attempts IN (4, n_logged)
QUALIFY attempts = min(attempts) OVER (PARTITION BY dialog_id)
"""

MODEL_USAGE_DAILY = f"""
SELECT sent_at::DATE AS call_date, count(*) AS n_requests, count(DISTINCT dialog_id) AS n_dialogs,
       count(*) FILTER (coalesce(status_code >= 400, true)) AS n_failed,
       count(*) FILTER (status_code = 429) AS n_rate_limited,
       coalesce(sum(prompt_tokens), 0)::BIGINT AS prompt_tokens,
       coalesce(sum(completion_tokens), 0)::BIGINT AS completion_tokens,
       {sql.percentile("latency", 50)} AS p50_latency_ms,
       {sql.percentile("latency", 95)} AS p95_latency_ms
FROM (
    SELECT *, CASE WHEN status_code < 400 THEN latency_ms END AS latency
    FROM {sql.parse_chat_responses("http_exchanges")}
)
GROUP BY 1
"""

DIALOGS_TO_ASK = f"""
WITH loads AS (
    SELECT dialog_id, max(loadedat) AS last_loadedat FROM {sql.LINES}
    WHERE dialog_id IN {sql.ids(sql.SINCE_INITIAL_DATE)} GROUP BY dialog_id
), asks AS (
    SELECT dialog_id, count(DISTINCT reply_id) AS n_calls, last_loadedat,
           max(asked_at) FILTER (reply IS NOT NULL) AS last_answered_at
    FROM loads LEFT JOIN replies USING (dialog_id) GROUP BY dialog_id, last_loadedat
)
SELECT dialog_id,
       CASE WHEN n_calls = 0 THEN 'never_asked' WHEN last_answered_at IS NULL THEN 'failed'
            ELSE 'stale' END AS reason,
       n_calls, last_loadedat, last_answered_at
FROM asks WHERE coalesce(last_loadedat > last_answered_at, true)
"""

REPEATED_CALL_WASTE = f"""
WITH asks AS (
    SELECT *, max(asked_at) FILTER (reply IS NOT NULL) OVER (
        PARTITION BY dialog_id ORDER BY asked_at, reply_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS answered_at
    FROM {sql.DISTINCT_REPLIES}
)
SELECT asked_at::DATE AS ask_date, count(*) AS n_calls, count(answered_at) AS n_repeated,
       count(answered_at) FILTER (NOT EXISTS (
           SELECT 1 FROM {sql.LINES} l WHERE l.dialog_id = asks.dialog_id
           AND l.loadedat > asks.answered_at AND l.loadedat <= asks.asked_at
       )) AS n_needless
FROM asks GROUP BY 1
"""
