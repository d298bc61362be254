"""DuckDB SQL equivalents of the queries in ``records``."""

from quotelens.queries import fragments_sql as sql

RECORDS_COMMISSION_PERCENT = f"""
WITH pieces AS (
    SELECT record_id, regexp_extract_all(transfer_commission, '{sql.NUMBER}') AS numbers,
           regexp_split_to_array(transfer_commission, '{sql.NUMBER}') AS gaps,
           regexp_full_match(transfer_commission, ' *{sql.NUMBER} *(- *{sql.NUMBER} *)?') AS is_bare
    FROM staged_records
), judged AS (
    SELECT *, len(numbers) = 2 AND (is_bare OR regexp_matches(gaps[3], '^ *(%|процент)')) AS b,
           len(numbers) IN (1, 2) AND (is_bare OR regexp_matches(gaps[2], '^ *(%|процент)')
                                       OR b AND trim(gaps[2], ' ') IN ('-', '–', '—', 'до')) AS a
    FROM pieces
)
SELECT record_id,
       list_avg([CASE WHEN a THEN replace(numbers[1], ',', '.')::DOUBLE END,
                 CASE WHEN b THEN replace(numbers[2], ',', '.')::DOUBLE END]) AS commission_percent,
       CASE WHEN a AND b THEN 'range' WHEN a OR b THEN 'single' ELSE 'unreadable' END AS reading
FROM judged
"""

RECORDS_CANONICAL_NAMES = f"""
SELECT record_id, coalesce(country, transfer_country) AS transfer_country,
       coalesce(bank, competitor_bank) AS competitor_bank,
       coalesce(currency, transfer_currency) AS transfer_currency,
       list_count([country, bank, currency])::INTEGER AS n_matched
FROM (
    SELECT *, {sql.canonical("r.transfer_country", "country")} AS country,
           {sql.canonical("r.competitor_bank", "bank")} AS bank,
           {sql.canonical("r.transfer_currency", "currency")} AS currency
    FROM staged_records r
)
"""

RECORDS_ACCEPT_OR_REJECT = f"""
SELECT record_id, dialog_id, verdict FROM {sql.judged("staged_records")}
"""

RECORDS_OPTIONAL_FIELDS = f"""
SELECT record_id, {sql.fill_missing("fx_control_cost")} AS fx_control_cost,
       {sql.fill_missing("transfer_currency")} AS transfer_currency,
       {sql.fill_missing("exchange_rate")} AS exchange_rate,
       translate(list_filter(terms, lambda t: suffix(t, '%'))[1], ',%', '.')::DOUBLE AS fee_percent,
       replace(list_filter(terms, lambda t: NOT suffix(t, '%'))[1], ',', '.')::DOUBLE AS fee_amount
FROM (
    SELECT *, regexp_extract_all(translate(fx_control_cost, ' ' || chr(160), ''), '{sql.NUMBER}%?')
        AS terms
    FROM staged_records
)
"""

RECORDS_ID_ECHO_AUDIT = f"""
SELECT record_id, dialog_id, echoed_id,
       CASE WHEN {sql.is_missing("echoed_id")} THEN 'missing'
            WHEN object_id IS NOT NULL THEN 'other_dialog' ELSE 'unknown' END AS problem,
       object_id AS other_dialog_id
FROM staged_records LEFT JOIN dialogs ON object_id::VARCHAR = trim(echoed_id, ' ')
WHERE trim(echoed_id, ' ') IS DISTINCT FROM dialog_id::VARCHAR
"""

RECORDS_GROUNDING_CHECK = f"""
WITH claims AS (
    SELECT record_id, dialog_id, unnest(['bank', 'country']) AS kind,
           unnest([competitor_bank, transfer_country]) AS written,
           unnest([bank, country]) AS canonical
    FROM {sql.judged("staged_records")}
), wordings AS (
    SELECT record_id, dialog_id, kind, {sql.normalize_text("written")} AS wording FROM claims
    UNION
    SELECT record_id, dialog_id, kind, {sql.normalize_text("spelling")}
    FROM claims JOIN aliases USING (kind, canonical)
), heard AS (
    SELECT record_id, list(DISTINCT kind) AS kinds
    FROM wordings JOIN (SELECT dialog_id, lower(text) AS said FROM {sql.PHRASES_WITH_TEXT}) USING (dialog_id)
    WHERE {sql.mention_position("said", "wording")} IS NOT NULL GROUP BY record_id
)
SELECT record_id, dialog_id,
       CASE WHEN NOT {sql.is_missing("competitor_bank")}
            THEN list_contains(coalesce(kinds, []), 'bank') END AS bank_heard,
       CASE WHEN NOT {sql.is_missing("transfer_country")}
            THEN list_contains(coalesce(kinds, []), 'country') END AS country_heard
FROM staged_records LEFT JOIN heard USING (record_id)
"""

BANK_SUCCESSOR_NAMES = f"""
WITH RECURSIVE steps AS (
    SELECT {sql.normalize_text("spelling")} AS folded, min(canonical) AS successor
    FROM aliases WHERE kind = 'bank' GROUP BY 1
), walks AS (
    SELECT competitor_bank, count(*) AS n_rows, [competitor_bank] AS visited, false AS is_loop
    FROM quote_history GROUP BY competitor_bank
    UNION ALL
    SELECT competitor_bank, n_rows, list_append(visited, successor),
           list_contains(visited, successor)
    FROM walks JOIN steps ON folded = {sql.normalize_text("visited[-1]")}
    WHERE NOT is_loop AND successor <> visited[-1]
)
SELECT competitor_bank, n_rows, CASE WHEN NOT is_loop THEN visited[-1] END AS final_name,
       CASE WHEN NOT is_loop THEN len(visited)::INTEGER - 1 END AS n_steps, is_loop AS in_loop
FROM walks QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY competitor_bank)
"""
