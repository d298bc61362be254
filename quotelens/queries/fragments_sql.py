"""DuckDB SQL fragments shared by the reference queries.

The queries favor readability over scalability and share no logic with the Spark code, so the two
implementations can be checked against each other.
"""

from quotelens.queries.context import (
    INITIAL_DATE,
    LAST_WEEK,
    MARKET,
    MODEL_NAME,
    SEGMENT,
)

IN_SEGMENT = f"split_entityid = '{SEGMENT}'"
IN_LAST_WEEK = f"{IN_SEGMENT} AND startedat >= TIMESTAMP '{LAST_WEEK.start}'"
SINCE_INITIAL_DATE = f"{IN_SEGMENT} AND startedat >= TIMESTAMP '{INITIAL_DATE}'"

OWN_BANK = f"'{MARKET.own_bank}'"
HOME_COUNTRY = f"'{MARKET.home_country}'"
IS_NO_DATA_REPLY = "contains(reply, 'Данные не найдены')"
NUMBER = "[0-9]+(?:[.,][0-9]+)?"
NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"

OPTIONAL_COLUMNS = "fx_control_cost, transfer_currency, exchange_rate"
MART_COLUMNS = f"dialog_id, transfer_country, transfer_commission, competitor_bank, {OPTIONAL_COLUMNS}"

PHRASE_ORDER = "startedat NULLS FIRST, speakertype NULLS FIRST, text"
TRANSCRIPT = f"coalesce(string_agg(line, chr(10) ORDER BY {PHRASE_ORDER}), '')"

PHRASES_WITH_TEXT = """(
    SELECT *, dialog_entityid AS dialog_id, speakertype || ': ' || text AS line
    FROM phrases WHERE text IS NOT NULL
)"""
LINES = f"(SELECT * FROM {PHRASES_WITH_TEXT} WHERE line IS NOT NULL AND dialog_id IS NOT NULL)"

DISTINCT_REPLIES = "(SELECT DISTINCT * FROM replies)"
LATEST_FIRST = "ORDER BY asked_at DESC, reply_id DESC"
LATEST_REPLIES = f"""(
    SELECT * FROM replies QUALIFY row_number() OVER (PARTITION BY dialog_id {LATEST_FIRST}) = 1
)"""
LATEST_ANSWERS = f"""(
    SELECT * FROM replies WHERE reply IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dialog_id {LATEST_FIRST}) = 1
)"""

LATEST_RUN_ROWS = """(
    SELECT * FROM quote_history QUALIFY run_date = max(run_date) OVER (PARTITION BY dialog_id)
)"""
QUOTES = (
    f"(SELECT * FROM {LATEST_RUN_ROWS} WHERE transfer_commission BETWEEN 0 AND 100)"
)


def ids(condition: str) -> str:
    """Select the IDs of calls matching ``condition``."""
    return f"(SELECT object_id AS dialog_id FROM dialogs WHERE {condition})"


def transcripts(condition: str, join_type: str = "LEFT") -> str:
    """Select the transcripts of matching calls; an INNER join excludes calls without speech."""
    return f"""(
        SELECT dialog_id, {TRANSCRIPT} AS full_dialog_text
        FROM {ids(condition)} {join_type} JOIN {PHRASES_WITH_TEXT} USING (dialog_id) GROUP BY dialog_id
    )"""


def prompts(condition: str) -> str:
    """Select the prompt and chat request for each matching call and template."""
    return rendered_prompts(transcripts(condition))


def rendered_prompts(relation: str) -> str:
    """Render the prompt and chat request for each transcript in ``relation`` and each template."""
    return f"""(
        SELECT * EXCLUDE (full_dialog_text, template_text),
               replace(replace(template_text, '{{dialog_id}}', dialog_id::VARCHAR),
                       '{{dialog_text}}', full_dialog_text) AS prompt,
               length(prompt) AS prompt_chars,
               to_json({{'model': '{MODEL_NAME}',
                         'messages': [{{'role': 'user', 'content': prompt}}],
                         'n': 1, 'temperature': 0.01}})::VARCHAR AS request
        FROM {relation}, prompt_templates
    )"""


def percentile(value: str, percent: int = 50) -> str:
    """Compute the nearest-rank percentile: the non-null value at position ceil(percent% of n)."""
    return f"list({value} ORDER BY {value} NULLS LAST)[(count({value}) * {percent} + 99) // 100]"


def normalize_text(text: str) -> str:
    """Lowercase the text and trim leading and trailing spaces."""
    return f"lower(trim({text}, ' '))"


def is_missing(text: str) -> str:
    """Check whether a field is null, empty or 'none' after normalization."""
    return f"coalesce({normalize_text(text)} IN ('', 'none'), true)"


def fill_missing(text: str) -> str:
    """Replace a missing value with the 'NONE' placeholder."""
    return f"CASE WHEN {is_missing(text)} THEN 'NONE' ELSE {text} END"


def canonical(name: str, kind: str) -> str:
    """Look up a name's canonical form in the aliases table, or null if there is no match."""
    return f"""(
        SELECT min(a.canonical) FROM aliases a
        WHERE a.kind = '{kind}' AND {normalize_text("a.spelling")} = {normalize_text(name)}
    )"""


def canonical_name(name: str, kind: str) -> str:
    """Resolve a name to its canonical form, falling back to the original."""
    return f"coalesce({canonical(name, kind)}, {name})"


def parse_commission(text: str) -> str:
    """Parse commission text into a percentage, or null if it cannot be parsed."""
    numbers = f"regexp_extract_all({text}, '{NUMBER}')"
    return f"""CASE
        WHEN len({numbers}) IN (1, 2)
         AND (regexp_matches({text}, '%|процент')
              OR regexp_full_match({text}, ' *{NUMBER} *(- *{NUMBER} *)?'))
        THEN list_avg(list_transform({numbers}, lambda n: replace(n, ',', '.')::DOUBLE))
    END"""


def judged(records: str) -> str:
    """Validate records, adding canonical names, the parsed ``percentage`` and a ``verdict``."""
    return f"""(
        SELECT *, CASE WHEN {is_missing("competitor_bank")} THEN 'missing_bank'
                       WHEN {is_missing("transfer_country")} THEN 'missing_country'
                       WHEN percentage IS NULL THEN 'no_commission'
                       WHEN bank = {OWN_BANK} THEN 'own_bank'
                       WHEN country = {HOME_COUNTRY} THEN 'domestic'
                       ELSE 'accepted' END AS verdict
        FROM (
            SELECT *, {canonical_name("r.competitor_bank", "bank")} AS bank,
                   {canonical_name("r.transfer_country", "country")} AS country,
                   {canonical_name("r.transfer_currency", "currency")} AS currency,
                   {parse_commission("r.transfer_commission")} AS percentage
            FROM {records} r
        )
    )"""


def mention_position(text: str, spelling: str) -> str:
    """Locate the first whole-word match of a normalized spelling in lowercase text, or null."""
    word_char = r"'[\p{L}\p{Nd}]'"
    return f"""CASE WHEN {spelling} <> '' AND contains({text}, {spelling}) THEN list_filter(
        range(instr({text}, {spelling}),
              length({text}) - length(string_split({text}, {spelling})[-1]) + 1),
        lambda i: substr({text}, i, length({spelling})) = {spelling}
              AND NOT regexp_matches(substr(' ' || {text}, i, 1), {word_char})
              AND NOT regexp_matches(substr({text}, i + length({spelling}), 1), {word_char})
    )[1] END"""


def mentions(relation: str, text: str = "text") -> str:
    """Join each row to the aliases it mentions, adding ``kind, spelling, canonical, place``."""
    return f"""(
        SELECT * FROM {relation} JOIN (
            SELECT {text}, kind, spelling, canonical,
                   {mention_position("lowered", "spelling")} AS place
            FROM (SELECT DISTINCT {text}, lower({text}) AS lowered FROM {relation})
            JOIN (SELECT DISTINCT kind, {normalize_text("spelling")} AS spelling, canonical FROM aliases)
              ON contains(lowered, spelling)
        ) USING ({text}) WHERE place IS NOT NULL
    )"""


def offline_model_quotes(condition: str, lines: str = LINES) -> str:
    """Compute the offline model's mart directly from the lines matching ``condition``."""
    percentage_lines = f"""(
        SELECT dialog_id, piece, count(*) AS copies,
               replace(regexp_extract(piece, '({NUMBER}) *%', 1), ',', '.') AS percentage
        FROM (
            SELECT dialog_id, unnest(string_split(line, chr(10))) AS piece
            FROM {lines} WHERE {condition}
        )
        WHERE regexp_matches(piece, '[0-9] *%') GROUP BY dialog_id, piece
    )"""
    first_mention = "first(canonical ORDER BY place, length(spelling) DESC, canonical)"
    return f"""
        SELECT dialog_id, transfer_country, percentage::DOUBLE AS transfer_commission,
               competitor_bank, 'NONE' AS fx_control_cost, 'NONE' AS transfer_currency,
               'NONE' AS exchange_rate
        FROM (
            SELECT dialog_id, copies, percentage,
                   {first_mention} FILTER (kind = 'bank') AS competitor_bank,
                   {first_mention} FILTER (kind = 'country') AS transfer_country
            FROM {mentions(percentage_lines, "piece")} GROUP BY dialog_id, piece, copies, percentage
        ), unnest(range(copies))
        WHERE competitor_bank <> {OWN_BANK} AND transfer_country <> {HOME_COUNTRY}
    """


def strict_json(text: str) -> str:
    """Parse strict JSON, or null if invalid; DuckDB alone accepts NaN and trailing commas."""
    without_strings = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    return rf"""CASE WHEN NOT regexp_matches({without_strings}, '(?i)nan|inf|,\s*[\]}}]')
                     THEN TRY_CAST({text} AS JSON) END"""


def json_member(value: str, key: str) -> str:
    """Extract ``key`` from a JSON object, or null if absent; duplicate keys use the last value."""
    keys = f"json_keys({value})"
    values = f"json_extract({value}, '$.*')"
    return f"list_reverse({values})[list_position(list_reverse({keys}), '{key}')]"


def json_string(value: str) -> str:
    """Decode a JSON string; other types yield null."""
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN {value} ->> '$' END"


def json_scalar_text(value: str) -> str:
    """Convert a JSON string or number to text; other types yield null."""
    return f"""CASE WHEN json_type({value}) = 'VARCHAR' OR json_type({value}) IN {NUMBER_TYPES}
                    THEN {value} ->> '$' END"""


def json_type_name(value: str) -> str:
    """Map a value's DuckDB JSON type to the standard JSON type name."""
    return f"""CASE WHEN json_type({value}) = 'VARCHAR' THEN 'string'
                    WHEN json_type({value}) IN {NUMBER_TYPES} THEN 'number'
                    ELSE lower(json_type({value})) END"""


def recover_json(replies: str) -> str:
    """Add each reply's ``fenced`` text, bracketed ``span``, JSON ``value`` and ``is_fenced``."""
    return rf"""(
        SELECT *, coalesce(json_type({strict_json("fenced")}) <> 'NULL', false) AS is_fenced,
               CASE WHEN is_fenced THEN fenced::JSON ELSE {strict_json("span")} END AS value
        FROM (
            SELECT *, regexp_extract_all(reply, '(?s)```json\n(.*?)\n```', 1)[1] AS fenced,
                   nullif(regexp_extract(regexp_extract(reply, '^[^\]]*\](?:[^\n]*\])?'),
                                         '(?s)\[.*'), '') AS span
            FROM {replies}
        )
    )"""


def parse_replies(replies: str) -> str:
    """Parse replies, adding ``elements``, ``n_records``, ``status`` and ``parse_method``."""
    return f"""(
        SELECT *, CASE WHEN NOT {IS_NO_DATA_REPLY} THEN json_extract(value, '$[*]') END AS elements,
               coalesce(len(elements), 0)::INTEGER AS n_records,
               CASE WHEN reply IS NULL THEN 'model_error' WHEN {IS_NO_DATA_REPLY} THEN 'no_data'
                    WHEN n_records > 0 THEN 'ok' ELSE 'unparsed' END AS status,
               CASE WHEN n_records = 0 THEN 'none' WHEN is_fenced THEN 'fence' ELSE 'span' END
                   AS parse_method
        FROM {recover_json(replies)}
    )"""


def records(replies: str) -> str:
    """Explode replies into records with text fields; ``fits`` flags mart-compatible records."""
    return f"""(
        SELECT *, json_type(element) = 'OBJECT' AS is_object,
               {json_scalar_text(json_member("element", "dialog_id"))} AS echoed_id,
               {json_scalar_text(json_member("element", "transfer_country"))} AS transfer_country,
               {json_scalar_text(json_member("element", "transfer_commission"))} AS transfer_commission,
               {json_scalar_text(json_member("element", "competitor_bank"))} AS competitor_bank,
               {json_scalar_text(json_member("element", "fx_control_cost"))} AS fx_control_cost,
               {json_scalar_text(json_member("element", "transfer_currency"))} AS transfer_currency,
               {json_scalar_text(json_member("element", "exchange_rate"))} AS exchange_rate,
               json_type({json_member("element", "transfer_country")}) = 'VARCHAR'
               AND json_type({json_member("element", "competitor_bank")}) = 'VARCHAR'
               AND json_type({json_member("element", "transfer_commission")}) IN {NUMBER_TYPES} AS fits
        FROM (
            SELECT reply_id, dialog_id, asked_at, model_name,
                   (generate_subscripts(elements, 1) - 1)::INTEGER AS pos,
                   unnest(elements) AS element
            FROM {parse_replies(replies)}
        )
    )"""


def typed_mart(replies: str) -> str:
    """Build the mart from the reply records that match its schema."""
    return f"""(
        SELECT * REPLACE (TRY_CAST(transfer_commission AS DOUBLE) AS transfer_commission)
        FROM (SELECT {MART_COLUMNS} FROM {records(replies)} WHERE fits)
        WHERE isfinite(TRY_CAST(transfer_commission AS DOUBLE))
    )"""


def parse_chat_responses(exchanges: str) -> str:
    """Parse ``reply``, ``finish_reason``, ``error_text`` and token counts from HTTP exchanges."""

    def extract_token_count(key: str) -> str:
        count = json_member("token_usage", key)
        return f"""CASE WHEN json_type({count}) = 'UBIGINT'
                        THEN TRY_CAST({count} ->> '$' AS INTEGER)::BIGINT END AS {key}"""

    return f"""(
        SELECT *, {json_string(json_member("message", "content"))} AS reply,
               CASE WHEN reply IS NOT NULL THEN {json_string(json_member("choice", "finish_reason"))} END
                   AS finish_reason,
               CASE WHEN reply IS NULL THEN body END AS error_text,
               {extract_token_count("prompt_tokens")}, {extract_token_count("completion_tokens")}
        FROM (
            SELECT *, json_extract({json_member("payload", "choices")}, '$[0]') AS choice,
                   {json_member("choice", "message")} AS message,
                   {json_member("payload", "usage")} AS token_usage
            FROM (
                SELECT *, CASE WHEN status_code < 400 THEN {strict_json("body")} END AS payload
                FROM {exchanges}
            )
        )
    )"""


def last_attempts(max_attempts: int) -> str:
    """Select each call's final HTTP exchange, allowing up to ``max_attempts`` attempts."""
    return f"""(
        SELECT * FROM (
            SELECT *, (row_number() OVER tries)::INTEGER AS attempts,
                   (sum(coalesce(latency_ms, 0)) OVER tries)::BIGINT AS total_latency_ms,
                   count(*) OVER (PARTITION BY dialog_id) AS n_logged
            FROM http_exchanges
            WINDOW tries AS (PARTITION BY dialog_id ORDER BY sent_at, exchange_id)
        )
        WHERE status_code < 400 OR attempts IN ({max_attempts}, n_logged)
        QUALIFY attempts = min(attempts) OVER (PARTITION BY dialog_id)
    )"""
