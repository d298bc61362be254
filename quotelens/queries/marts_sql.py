"""DuckDB SQL equivalents of the queries in ``marts``."""

from quotelens.queries import fragments_sql as sql
from quotelens.queries.context import INITIAL_DATE, RUN_TIME
from quotelens.queries.marts import RUN_STOPPED_AT

_WEEKS_REPLIES = (
    f"(SELECT * FROM {sql.LATEST_REPLIES} NATURAL JOIN {sql.ids(sql.IN_LAST_WEEK)})"
)

QUOTE_MART_JOB = f"SELECT * FROM {sql.typed_mart(_WEEKS_REPLIES)}"

QUOTE_MART_WITH_RULES = f"""
SELECT dialog_id, country AS transfer_country, percentage AS transfer_commission,
       bank AS competitor_bank, {sql.fill_missing("fx_control_cost")} AS fx_control_cost,
       {sql.fill_missing("currency")} AS transfer_currency,
       {sql.fill_missing("exchange_rate")} AS exchange_rate
FROM {sql.judged(sql.records(_WEEKS_REPLIES))} WHERE verdict = 'accepted'
"""

QUOTE_MART_OFFLINE_MODEL = sql.offline_model_quotes(
    f"dialog_id IN {sql.ids(sql.IN_LAST_WEEK)}"
)

QUOTE_MART_ALL_CALLS = sql.offline_model_quotes(f"dialog_id IN {sql.ids('true')}")

_CORRECTED_LINES = """(
    SELECT dialog_entityid AS dialog_id, speakertype || ': ' || text AS line FROM phrases
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY loadedat DESC) = 1
)"""
_SINCE_START = f"startedat >= TIMESTAMP '{INITIAL_DATE}'"

QUOTE_MART_FROM_SQL = sql.offline_model_quotes(
    f"dialog_id IN {sql.ids(_SINCE_START)}", _CORRECTED_LINES
)

_BEFORE_RUN_DAY = f"{sql.SINCE_INITIAL_DATE} AND startedat < DATE '{RUN_TIME.date()}'"

QUOTE_MART_INTO_EXISTING_TABLE = f"""
WITH answers AS (SELECT * FROM {sql.LATEST_REPLIES} NATURAL JOIN {sql.ids(_BEFORE_RUN_DAY)}),
     fresh AS {sql.typed_mart("answers")}
SELECT * FROM fresh
UNION ALL
SELECT {sql.MART_COLUMNS} FROM {sql.LATEST_RUN_ROWS}
WHERE NOT EXISTS (FROM fresh)
   OR dialog_id NOT IN (
       SELECT dialog_id FROM {sql.parse_replies("answers")} WHERE status IN ('ok', 'no_data')
   )
"""

QUOTE_MART_BACKFILL = f"""
SELECT window_start, {sql.MART_COLUMNS}
FROM {sql.typed_mart(sql.LATEST_REPLIES)}
JOIN (
    SELECT object_id AS dialog_id,
           time_bucket(INTERVAL 7 DAY, startedat, TIMESTAMP '{INITIAL_DATE}')::DATE AS window_start
    FROM dialogs WHERE {sql.SINCE_INITIAL_DATE} AND startedat < DATE '{RUN_TIME.date()}'
) USING (dialog_id)
"""

QUOTE_MART_RESUME = f"""
WITH staged AS (
    SELECT * FROM replies WHERE asked_at < TIMESTAMP '{RUN_STOPPED_AT}'
    QUALIFY row_number() OVER (PARTITION BY dialog_id {sql.LATEST_FIRST}) = 1
), asked AS (
    SELECT * FROM replies WHERE asked_at >= TIMESTAMP '{RUN_STOPPED_AT}'
    QUALIFY row_number() OVER (PARTITION BY dialog_id ORDER BY asked_at, reply_id) = 1
)
SELECT c.dialog_id,
       CASE WHEN s.reply IS NOT NULL THEN 'staged' WHEN a.reply IS NOT NULL THEN 'asked'
            ELSE 'failed' END AS origin,
       coalesce(s.reply_id, a.reply_id) AS reply_id, coalesce(s.reply, a.reply) AS reply,
       (s.reply IS NULL)::INTEGER AS calls_after_restart
FROM {sql.ids(sql.IN_LAST_WEEK)} c
LEFT JOIN staged s ON s.dialog_id = c.dialog_id AND s.reply IS NOT NULL
LEFT JOIN asked a ON a.dialog_id = c.dialog_id AND a.reply IS NOT NULL
"""

MART_UPSERT_BY_DIALOG = """
SELECT *, min(run_date) OVER (PARTITION BY dialog_id) AS first_run_date
FROM quote_history QUALIFY run_date = max(run_date) OVER (PARTITION BY dialog_id)
"""

MART_SNAPSHOT_DIFF = """
WITH runs AS (
    SELECT *, lag(run_date) OVER (PARTITION BY dialog_id ORDER BY run_date) AS previous_run_date
    FROM (SELECT DISTINCT dialog_id, run_date FROM quote_history)
), compared AS (
    SELECT r.dialog_id, r.run_date, competitor_bank, transfer_country, previous_run_date,
           count(*) FILTER (h.run_date < r.run_date) AS old_count,
           count(*) FILTER (h.run_date = r.run_date) AS new_count,
           min(transfer_commission) FILTER (h.run_date < r.run_date) AS old_min,
           min(transfer_commission) FILTER (h.run_date = r.run_date) AS new_min
    FROM runs r JOIN quote_history h
      ON h.dialog_id = r.dialog_id AND h.run_date BETWEEN previous_run_date AND r.run_date
    WHERE isfinite(transfer_commission) GROUP BY 1, 2, 3, 4, 5
)
SELECT dialog_id, run_date, competitor_bank, transfer_country, previous_run_date,
       CASE WHEN old_count = 0 THEN 'added' WHEN new_count = 0 THEN 'removed' ELSE 'changed' END
           AS change_kind,
       old_count, new_count, old_min, new_min
FROM compared WHERE old_count <> new_count OR old_min <> new_min
"""

MART_RULE_AUDIT = f"""
SELECT run_date, count(*) AS n_rows, count(DISTINCT dialog_id) AS n_dialogs,
       count(*) - count(DISTINCT row({sql.MART_COLUMNS})) AS n_repeats,
       count(*) FILTER ({sql.is_missing("competitor_bank")} OR {sql.is_missing("transfer_country")})
           AS n_missing_name,
       count(*) FILTER (bank = {sql.OWN_BANK}) AS n_own_bank,
       count(*) FILTER (country = {sql.HOME_COUNTRY}) AS n_domestic,
       count(*) FILTER (transfer_commission NOT BETWEEN 0 AND 100) AS n_bad_commission,
       count(*) FILTER (object_id IS NULL) AS n_unknown_dialog
FROM (
    SELECT *, {sql.canonical_name("h.competitor_bank", "bank")} AS bank,
           {sql.canonical_name("h.transfer_country", "country")} AS country
    FROM quote_history h LEFT JOIN dialogs ON object_id = dialog_id
)
GROUP BY run_date
"""
