"""DuckDB SQL equivalents of the queries in ``steps``."""

from quotelens.queries import fragments_sql as sql
from quotelens.queries.context import INITIAL_DATE, RUN_TIME
from quotelens.queries.transcripts_sql import CONVERSATION_TRANSCRIPTS, TRANSCRIPT_PARTS

_CALLS = "SELECT object_id AS dialog_id, split_entityid, startedat FROM dialogs"
_NOW = f"TIMESTAMP '{RUN_TIME}'"
_PHRASE_COLUMNS = "dialog_id, startedat AS phrase_time, speakertype, text"
_PARTS = f"({TRANSCRIPT_PARTS})"
_DEFAULT_PROMPTS = f"{sql.rendered_prompts(_PARTS)} WHERE template_name = 'quotes_full'"
_RECORDS = sql.judged(
    f"(SELECT * FROM {sql.records(sql.DISTINCT_REPLIES)} WHERE is_object)"
)

SCAN_CATALOG_TABLE = "SELECT * FROM phrases"

SOURCE_SQL = f"SELECT * FROM {sql.transcripts(sql.SINCE_INITIAL_DATE, 'INNER')}"

FILTER_SEGMENT = f"{_CALLS} WHERE {sql.IN_SEGMENT}"

FILTER_LOOKBACK_CALENDAR = f"{_CALLS} WHERE startedat >= CAST({_NOW} AS DATE) - 7"

FILTER_LOOKBACK_ROLLING = f"{_CALLS} WHERE startedat >= {_NOW} - INTERVAL 7 DAY"

FILTER_RUN_WINDOW = (
    f"{_CALLS} WHERE startedat >= TIMESTAMP '{INITIAL_DATE}' AND startedat < {_NOW}"
)

FILTER_TEXT_NOT_NULL = f"""
SELECT object_id AS phrase_id, {_PHRASE_COLUMNS}, loadedat FROM {sql.PHRASES_WITH_TEXT}
"""

PROJECT_DIALOG_PHRASES = f"SELECT {_PHRASE_COLUMNS} FROM {sql.PHRASES_WITH_TEXT}"

JOIN_KEEP_EMPTY_DIALOGS = f"""
SELECT {_PHRASE_COLUMNS} FROM {sql.ids("true")} LEFT JOIN {sql.PHRASES_WITH_TEXT} USING (dialog_id)
"""

JOIN_DROP_EMPTY_DIALOGS = f"""
SELECT {_PHRASE_COLUMNS} FROM {sql.ids("true")} JOIN {sql.PHRASES_WITH_TEXT} USING (dialog_id)
"""

WINDOW_PHRASE_ORDER = f"""
SELECT {_PHRASE_COLUMNS},
       (row_number() OVER (PARTITION BY dialog_id ORDER BY {sql.PHRASE_ORDER}))::INTEGER
           AS phrase_order
FROM {sql.ids("true")} JOIN {sql.PHRASES_WITH_TEXT} USING (dialog_id)
"""

STR_SPEAKER_LINE = (
    "SELECT object_id, loadedat, speakertype || ': ' || text AS line FROM phrases"
)

AGG_ORDERED_LINES = """
SELECT conv_id AS dialog_id,
       coalesce(list(line ORDER BY turn NULLS FIRST, role, text) FILTER (line IS NOT NULL), [])
           AS lines
FROM (SELECT *, role || ': ' || text AS line FROM conversations) GROUP BY conv_id
"""

STR_TRANSCRIPT = f"SELECT dialog_id, full_dialog_text FROM ({CONVERSATION_TRANSCRIPTS})"

SORT_TRANSCRIPTS = f"{STR_TRANSCRIPT} ORDER BY dialog_id"

STR_RENDER_PROMPT = (
    f"SELECT dialog_id, char_offset, prompt, prompt_chars FROM {_DEFAULT_PROMPTS}"
)

JSON_CHAT_REQUEST = f"SELECT dialog_id, char_offset, request FROM {_DEFAULT_PROMPTS}"

MODEL_ISOLATE_ERRORS = f"""
SELECT dialog_id, attempts, reply, error_text FROM {sql.parse_chat_responses(sql.last_attempts(1))}
"""

MODEL_BATCH_RETRY = f"""
SELECT dialog_id, attempts, reply, error_text FROM {sql.parse_chat_responses(sql.last_attempts(4))}
"""

JSON_CHAT_RESPONSE = f"""
SELECT exchange_id, reply, error_text, prompt_tokens, completion_tokens
FROM {sql.parse_chat_responses("http_exchanges")}
"""

FILTER_NO_DATA_REPLY = f"""
SELECT DISTINCT reply_id, dialog_id, reply FROM replies WHERE NOT {sql.IS_NO_DATA_REPLY}
"""

STR_FENCED_JSON = f"SELECT reply_id, fenced FROM {sql.recover_json('replies')}"

STR_BRACKET_SPAN = f"SELECT reply_id, span FROM {sql.recover_json('replies')}"

JSON_PARSE_STRICT = f"""
SELECT reply_id, {sql.json_type_name(sql.strict_json("fenced"))} AS json_type
FROM {sql.recover_json("replies")}
"""

JSON_RECOVER = f"""
SELECT reply_id, is_fenced, {sql.json_type_name("value")} AS json_type,
       CASE WHEN json_type(value) = 'ARRAY' THEN json_array_length(value)::INTEGER END AS n_elements
FROM {sql.recover_json("replies")}
"""

FILTER_NONEMPTY_ARRAY = f"""
SELECT reply_id, dialog_id, n_records FROM {sql.parse_replies(sql.DISTINCT_REPLIES)} WHERE n_records > 0
"""

AGG_EXTRACTION_OUTCOMES = f"""
SELECT status, parse_method, count(DISTINCT dialog_id) AS n_dialogs,
       sum(n_records)::BIGINT AS n_records
FROM {sql.parse_replies(sql.DISTINCT_REPLIES)} GROUP BY 1, 2
"""

FLATTEN_RECORDS = f"""
SELECT reply_id, pos, dialog_id, {sql.json_type_name("element")} AS json_type
FROM {sql.records(sql.DISTINCT_REPLIES)}
"""

RULE_DIALOG_ID = f"""
SELECT reply_id, pos, dialog_id, echoed_id,
       trim(echoed_id, ' ') IS DISTINCT FROM dialog_id::VARCHAR AS wrong_echo
FROM {_RECORDS}
"""

RULE_COMMISSION_PERCENT = f"""
SELECT reply_id, pos, transfer_commission, percentage AS commission_percent FROM {_RECORDS}
"""

RULE_CANONICAL_NAMES = f"""
SELECT reply_id, pos, country AS transfer_country, bank AS competitor_bank,
       currency AS transfer_currency
FROM {_RECORDS}
"""

RULE_REQUIRED_FIELDS = f"""
SELECT reply_id, pos,
       CASE WHEN verdict NOT IN ('own_bank', 'domestic', 'accepted') THEN verdict END
           AS reject_reason
FROM {_RECORDS}
"""

RULE_EXCLUSIONS = f"""
SELECT reply_id, pos,
       CASE WHEN bank = {sql.OWN_BANK} THEN 'own_bank'
            WHEN country = {sql.HOME_COUNTRY} THEN 'domestic' END AS reject_reason
FROM {_RECORDS}
"""

RULE_OPTIONAL_FIELDS = f"""
SELECT reply_id, pos, {sql.fill_missing("fx_control_cost")} AS fx_control_cost,
       {sql.fill_missing("transfer_currency")} AS transfer_currency,
       {sql.fill_missing("exchange_rate")} AS exchange_rate
FROM {_RECORDS}
"""

PROJECT_TYPED_MART = f"SELECT * FROM {sql.typed_mart(sql.DISTINCT_REPLIES)}"

AGG_RECORD_COUNT = (
    f"SELECT count(*) AS n_records FROM {sql.typed_mart(sql.DISTINCT_REPLIES)}"
)

AGG_VALIDATE_STAGE = """
SELECT *, n_rows = 0 AS is_empty FROM (
    SELECT 'dialogs' AS stage, count(*) AS n_rows, 3 AS n_columns FROM dialogs
    UNION ALL SELECT 'phrases', count(*), 6 FROM phrases
    UNION ALL SELECT 'replies', count(*), 6 FROM replies
)
"""

SINK_FEATURE_TABLE = "SELECT * FROM quote_history"

SINK_SKIP_EMPTY = SINK_FEATURE_TABLE
