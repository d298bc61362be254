"""DuckDB SQL equivalents of the queries in ``replies``."""

from quotelens.queries import fragments_sql as sql

REPLY_OUTCOMES = f"""
SELECT reply_id, dialog_id, status, parse_method, n_records FROM {sql.parse_replies(sql.DISTINCT_REPLIES)}
"""

REPLY_RECORDS = f"""
SELECT reply_id, pos, dialog_id, is_object, echoed_id, transfer_country, transfer_commission,
       competitor_bank, {sql.OPTIONAL_COLUMNS}
FROM {sql.records(sql.DISTINCT_REPLIES)}
"""

EXTRACTION_OUTCOME_SUMMARY = f"""
SELECT asked_at::DATE AS ask_date, model_name, status, parse_method, count(*) AS n_replies,
       count(DISTINCT dialog_id) AS n_dialogs, sum(n_records)::BIGINT AS n_records
FROM {sql.parse_replies(sql.DISTINCT_REPLIES)} GROUP BY 1, 2, 3, 4
"""

REPLY_SCHEMA_DRIFT = f"""
WITH fields AS (
    SELECT model_name, asked_at, json_keys(element) AS names,
           generate_subscripts(json_keys(element), 1) AS place,
           unnest(json_extract(element, '$.*')) AS content
    FROM {sql.records(sql.DISTINCT_REPLIES)} WHERE is_object
)
SELECT model_name, names[place] AS field_name, {sql.json_type_name("content")} AS json_type,
       count(*) AS n_records, min(asked_at) AS first_seen, max(asked_at) AS last_seen,
       list_contains(string_split('{sql.MART_COLUMNS}', ', '), names[place]) AS is_expected
FROM fields WHERE NOT list_contains(names[place + 1:], names[place]) GROUP BY 1, 2, 3
"""

ANSWER_STABILITY = f"""
WITH quote_sets AS (
    SELECT reply_id, list(DISTINCT to_json(
        [competitor_bank, transfer_country, TRY_CAST(transfer_commission AS DOUBLE)::VARCHAR]
    )::VARCHAR) AS quotes
    FROM {sql.records(sql.DISTINCT_REPLIES)} WHERE fits GROUP BY reply_id
), pairs AS (
    SELECT model_name AS earlier_model, lead(model_name) OVER in_time AS later_model,
           coalesce(quotes, []) AS earlier, lead(coalesce(quotes, [])) OVER in_time AS later
    FROM {sql.DISTINCT_REPLIES} LEFT JOIN quote_sets USING (reply_id) WHERE reply IS NOT NULL
    WINDOW in_time AS (PARTITION BY dialog_id ORDER BY asked_at, reply_id)
), sizes AS (
    SELECT *, len(list_distinct(earlier || later)) AS either,
           len(earlier) + len(later) - either AS shared
    FROM pairs WHERE later_model IS NOT NULL
)
SELECT earlier_model, later_model, count(*) AS n_pairs,
       count(*) FILTER (shared = either) AS n_same, count(*) FILTER (either = 0) AS n_both_empty,
       sum(shared)::BIGINT AS n_shared, sum(either)::BIGINT AS n_either
FROM sizes GROUP BY 1, 2
"""

EXTRACTION_FUNNEL = f"""
WITH heard AS (
    SELECT dialog_id, status FROM (SELECT DISTINCT dialog_id FROM {sql.LINES})
    LEFT JOIN {sql.parse_replies(sql.LATEST_REPLIES)} USING (dialog_id)
)
SELECT split_entityid, startedat::DATE AS start_date, count(*) AS n_dialogs,
       count(dialog_id) AS n_with_speech, count(status) AS n_asked,
       count(*) FILTER (status <> 'model_error') AS n_answered,
       count(*) FILTER (status NOT IN ('model_error', 'no_data')) AS n_with_data,
       count(*) FILTER (status = 'ok') AS n_parsed
FROM dialogs LEFT JOIN heard ON dialog_id = object_id
WHERE split_entityid IS NOT NULL AND startedat IS NOT NULL GROUP BY 1, 2
"""

MODEL_VS_LABELS = f"""
WITH truth AS (
    SELECT dialog_id, max(has_quote) AS has_quote FROM dialog_labels
    WHERE has_quote IS NOT NULL GROUP BY dialog_id
), findings AS (
    SELECT dialog_id, model_name, status = 'ok' AS found
    FROM {sql.parse_replies("replies")} WHERE reply IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dialog_id, model_name {sql.LATEST_FIRST}) = 1
)
SELECT model_name, count(*) FILTER (found AND has_quote) AS true_pos,
       count(*) FILTER (found AND NOT has_quote) AS false_pos,
       count(*) FILTER (NOT found AND has_quote) AS false_neg,
       count(*) FILTER (NOT found AND NOT has_quote) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
       true_pos / nullif(true_pos + false_neg, 0) AS recall_rate
FROM findings JOIN truth USING (dialog_id) GROUP BY model_name
"""

_PRICED_SPEECH = f"(SELECT * FROM {sql.PHRASES_WITH_TEXT} WHERE regexp_matches(text, '[0-9] *(%|процент)'))"

MISSED_QUOTE_CANDIDATES = f"""
WITH evidence AS (
    SELECT dialog_id, object_id FROM {sql.mentions(_PRICED_SPEECH)}
    GROUP BY dialog_id, object_id, text
    HAVING bool_or(kind = 'bank' AND canonical <> {sql.OWN_BANK})
       AND bool_or(kind = 'country' AND canonical <> {sql.HOME_COUNTRY})
)
SELECT dialog_id, reply_id, count(DISTINCT object_id) AS n_phrases,
       min(object_id) AS first_phrase_id
FROM {sql.LATEST_ANSWERS} JOIN evidence USING (dialog_id)
WHERE {sql.IS_NO_DATA_REPLY} GROUP BY dialog_id, reply_id
"""

REVIEW_SAMPLE = f"""
SELECT reply_id, dialog_id, model_name, asked_at::DATE AS ask_date, reply,
       greatest(count(*) OVER stratum / 20, 1) AS sample_weight
FROM {sql.DISTINCT_REPLIES} WHERE reply IS NOT NULL
WINDOW stratum AS (PARTITION BY model_name, asked_at::DATE)
QUALIFY row_number() OVER (stratum ORDER BY sha256(reply_id::VARCHAR)) <= 20
"""
