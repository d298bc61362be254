"""DuckDB SQL equivalents of the queries in ``transcripts``."""

from quotelens.queries import fragments_sql as sql
from quotelens.queries.context import PART_CHARS, RUN_TIME
from quotelens.queries.transcripts import TRANSCRIPTS_FIRST_STORED

_IN_LAST_168_HOURS = (
    f"{sql.IN_SEGMENT} AND startedat >= TIMESTAMP '{RUN_TIME}' - INTERVAL 168 HOUR"
)
_IS_LATE = f"loadedat >= TIMESTAMP '{TRANSCRIPTS_FIRST_STORED}'"

TRANSCRIPTS_CALENDAR_WEEK = (
    f"SELECT * FROM {sql.transcripts(sql.IN_LAST_WEEK)} ORDER BY dialog_id"
)

TRANSCRIPTS_ROLLING_JOB = (
    f"SELECT * FROM {sql.transcripts(_IN_LAST_168_HOURS, 'INNER')}"
)

CUSTOM_SQL_EXTRACT = f"""
SELECT dialog_id, {sql.TRANSCRIPT} AS full_dialog_text
FROM {sql.LINES} WHERE speakertype = 'CLIENT' AND dialog_id IN {sql.ids(sql.SINCE_INITIAL_DATE)}
GROUP BY dialog_id
"""

VALIDATED_ETL_RUN = f"""
WITH sizes AS (
    SELECT count(*) AS n_spoken, count(line) AS n_lines
    FROM {sql.PHRASES_WITH_TEXT} WHERE dialog_id IN {sql.ids("true")}
)
SELECT stage, if(n_columns = 4, n_spoken, n_lines) AS n_rows, n_columns, n_rows = 0 AS is_empty
FROM sizes,
     (VALUES ('raw_data', 4), ('transformed_data', 3), ('loaded_data', 3)) s(stage, n_columns)
"""

PHRASES_MERGE_CORRECTIONS = """
SELECT *, min(loadedat) OVER (PARTITION BY object_id) AS first_loadedat
FROM phrases QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY loadedat DESC) = 1
"""

TRANSCRIPTS_LATE_REFRESH = f"""
SELECT dialog_id, {sql.TRANSCRIPT} AS full_dialog_text, count(*) AS n_lines,
       CASE WHEN bool_and({_IS_LATE}) THEN 'inserted' WHEN bool_or({_IS_LATE}) THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM {sql.LINES} WHERE dialog_id IN {sql.ids(sql.IN_SEGMENT)} GROUP BY dialog_id
"""

TRANSCRIPT_PARTS = f"""
SELECT dialog_id, min(line_start)::BIGINT AS char_offset, {sql.TRANSCRIPT} AS full_dialog_text,
       count(line) AS n_lines
FROM (
    SELECT *, coalesce(sum(length(line) + 1) OVER (
        PARTITION BY dialog_id ORDER BY {sql.PHRASE_ORDER}
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS line_start
    FROM {sql.ids("true")} LEFT JOIN {sql.LINES} USING (dialog_id)
)
GROUP BY dialog_id, line_start // {PART_CHARS}
"""

CONVERSATION_TRANSCRIPTS = """
SELECT conv_id AS dialog_id,
       coalesce(string_agg(role || ': ' || text, chr(10) ORDER BY turn NULLS FIRST, role, text), '')
           AS full_dialog_text,
       count(role || text) AS n_lines
FROM conversations GROUP BY conv_id
"""

ORDERED_PHRASES = f"""
SELECT dialog_id, startedat AS phrase_time, speakertype, text,
       (row_number() OVER (PARTITION BY dialog_id ORDER BY {sql.PHRASE_ORDER}))::INTEGER
           AS phrase_order
FROM {sql.ids("true")} LEFT JOIN {sql.PHRASES_WITH_TEXT} USING (dialog_id)
"""

SOURCE_QUALITY_REPORT = f"""
WITH dialog_checks AS (
    SELECT count(*) AS n_checked,
           count(*) - count(split_entityid) AS dialog_null_segment,
           count(*) - count(startedat) AS dialog_null_start,
           count(*) - count(dialog_id) AS dialog_no_text
    FROM dialogs LEFT JOIN (SELECT DISTINCT dialog_id FROM {sql.PHRASES_WITH_TEXT}) ON dialog_id = object_id
), phrase_checks AS (
    SELECT count(*) AS n_checked,
           count(*) - count(dialog_id) AS phrase_no_dialog,
           count(*) - count(text) AS phrase_null_text,
           count(*) FILTER (trim(text, ' ') = '') AS phrase_blank_text,
           count(*) - count(speakertype) AS phrase_null_speaker,
           count(*) - count(startedat) AS phrase_null_time,
           count(*) FILTER (loadedat > startedat + INTERVAL 1 HOUR) AS phrase_late,
           count(*) - count(DISTINCT object_id) AS phrase_redelivered,
           count(*) FILTER (EXISTS (
               SELECT 1 FROM phrases o WHERE o.dialog_entityid = p.dialog_entityid
               AND o.startedat = p.startedat AND o.object_id <> p.object_id
           )) AS phrase_tied_time
    FROM phrases p LEFT JOIN {sql.ids("true")} ON dialog_id = dialog_entityid
)
SELECT check_name, n_failed, n_checked
FROM (SELECT * FROM dialog_checks UNION ALL BY NAME SELECT * FROM phrase_checks)
UNPIVOT (n_failed FOR check_name IN (COLUMNS(* EXCLUDE n_checked)))
"""

DIALOG_TALK_STATS = f"""
SELECT dialog_id, count(*) AS n_lines, count(*) FILTER (speaker = 'CLIENT') AS n_client_lines,
       sum(length(text))::BIGINT AS text_chars, min(startedat) AS first_at,
       max(startedat) AS last_at, count(*) FILTER (speaker <> previous) AS n_speaker_changes
FROM (
    SELECT *, upper(speakertype) AS speaker,
           lag(speaker) OVER (PARTITION BY dialog_id ORDER BY {sql.PHRASE_ORDER}) AS previous
    FROM {sql.LINES}
)
GROUP BY dialog_id
"""

COMPETITOR_MENTIONS = f"""
SELECT dialog_id, canonical AS competitor_bank, count(DISTINCT object_id) AS n_phrases,
       count(DISTINCT object_id) FILTER (upper(speakertype) = 'CLIENT') AS n_client_phrases,
       min(startedat) AS first_at
FROM {sql.mentions(sql.PHRASES_WITH_TEXT)}
WHERE kind = 'bank' AND canonical <> {sql.OWN_BANK} AND dialog_id IS NOT NULL
GROUP BY dialog_id, canonical
"""
