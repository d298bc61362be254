"""DuckDB SQL equivalents of the queries in ``prices``."""

from quotelens.queries import fragments_sql as sql

_MEDIAN = sql.percentile("transfer_commission")
_IS_NAMED = (
    "competitor_bank NOT IN ('', 'NONE') AND transfer_country NOT IN ('', 'NONE')"
)
_TIMED_QUOTES = f"""(
    SELECT dialog_id, competitor_bank, transfer_country, transfer_commission, startedat AS quoted_at
    FROM {sql.QUOTES} JOIN dialogs ON object_id = dialog_id WHERE startedat IS NOT NULL
)"""
_USUAL = """coalesce((
    SELECT {term} FROM quotes o
    WHERE o.competitor_bank = q.competitor_bank AND o.transfer_country = q.transfer_country
      AND {term} NOT IN ('', 'NONE')
    GROUP BY {term} ORDER BY count(*) DESC, {term} LIMIT 1
), 'NONE')"""

COMPETITOR_PRICE_LIST = f"""
WITH quotes AS {sql.QUOTES}
SELECT competitor_bank, transfer_country, count(*) AS n_quotes,
       count(DISTINCT dialog_id) AS n_dialogs, min(transfer_commission) AS min_commission,
       {_MEDIAN} AS median_commission, avg(transfer_commission) AS mean_commission,
       max(transfer_commission) AS max_commission,
       {_USUAL.format(term="o.transfer_currency")} AS usual_currency,
       {_USUAL.format(term="o.exchange_rate")} AS usual_rate
FROM quotes q GROUP BY competitor_bank, transfer_country
"""

CHEAPEST_COMPETITORS = f"""
SELECT transfer_country,
       (row_number() OVER (PARTITION BY transfer_country
                           ORDER BY median_commission, n_quotes DESC, competitor_bank))::INTEGER
           AS price_rank,
       competitor_bank, median_commission, n_quotes
FROM (
    SELECT transfer_country, competitor_bank, {_MEDIAN} AS median_commission, count(*) AS n_quotes
    FROM {sql.QUOTES}
    WHERE {_IS_NAMED} AND competitor_bank <> {sql.OWN_BANK}
      AND transfer_country <> {sql.HOME_COUNTRY}
    GROUP BY 1, 2 HAVING count(*) >= 2
)
QUALIFY price_rank <= 3
"""

COMMISSION_OUTLIERS = f"""
WITH finite AS (SELECT * FROM {sql.LATEST_RUN_ROWS} WHERE isfinite(transfer_commission))
SELECT dialog_id, competitor_bank, transfer_country, transfer_commission, country_median,
       if(transfer_commission > country_median, 'high', 'low') AS side
FROM finite JOIN (
    SELECT transfer_country, {_MEDIAN} AS country_median FROM finite GROUP BY 1 HAVING count(*) >= 5
) USING (transfer_country)
WHERE country_median > 0
  AND transfer_commission NOT BETWEEN country_median / 8 AND country_median * 8
"""

PRICE_CUBE = f"""
SELECT grouping(competitor_bank, transfer_country, currency)::INTEGER AS rolled_up,
       competitor_bank, transfer_country, currency AS transfer_currency, count(*) AS n_quotes,
       count(DISTINCT dialog_id) AS n_dialogs, avg(transfer_commission) AS mean_commission,
       min(transfer_commission) AS min_commission, max(transfer_commission) AS max_commission
FROM (SELECT *, coalesce(transfer_currency, 'NONE') AS currency FROM {sql.QUOTES})
GROUP BY CUBE (competitor_bank, transfer_country, currency) HAVING count(*) > 0
"""

COMPETITOR_HEAD_TO_HEAD = f"""
WITH prices AS (
    SELECT dialog_id, transfer_country, competitor_bank AS bank, min(transfer_commission) AS price
    FROM {sql.QUOTES} WHERE {_IS_NAMED} GROUP BY 1, 2, 3
)
SELECT a.bank AS bank_a, b.bank AS bank_b, count(*) AS n_comparisons,
       count(DISTINCT dialog_id) AS n_dialogs, count(*) FILTER (a.price < b.price) AS a_cheaper,
       count(*) FILTER (a.price > b.price) AS b_cheaper,
       count(*) FILTER (a.price = b.price) AS n_equal
FROM prices a JOIN prices b USING (dialog_id, transfer_country) WHERE a.bank < b.bank GROUP BY 1, 2
"""

DIALOG_QUOTE_FEATURES = f"""
SELECT object_id AS dialog_id, count(q.dialog_id) AS n_quotes,
       count(DISTINCT competitor_bank) AS n_banks, count(DISTINCT transfer_country) AS n_countries,
       min(transfer_commission) AS best_commission,
       first(competitor_bank ORDER BY transfer_commission, competitor_bank) AS best_bank,
       first(transfer_country ORDER BY transfer_commission, competitor_bank, transfer_country)
           AS best_country,
       coalesce(bool_or(fx_control_cost NOT IN ('', 'NONE')), false) AS names_fee
FROM dialogs LEFT JOIN {sql.QUOTES} q ON q.dialog_id = object_id GROUP BY object_id
"""

WEEKLY_PRICE_TREND = f"""
WITH quotes AS (SELECT *, date_trunc('week', quoted_at)::DATE AS week_start FROM {_TIMED_QUOTES}),
weeks AS (
    SELECT competitor_bank, transfer_country, week_start, count(*) AS n_quotes,
           avg(transfer_commission) AS mean_commission
    FROM quotes GROUP BY 1, 2, 3
)
SELECT *,
       (SELECT p.mean_commission FROM weeks p
        WHERE p.competitor_bank = w.competitor_bank AND p.transfer_country = w.transfer_country
          AND p.week_start = w.week_start - 7) AS previous_mean,
       (SELECT avg(transfer_commission) FROM quotes q
        WHERE q.transfer_country = w.transfer_country AND q.week_start = w.week_start)
           AS market_mean
FROM weeks w
"""

TARIFF_PERIODS = f"""
WITH daily AS (
    SELECT competitor_bank, transfer_country, quoted_at::DATE AS quoted_on,
           {_MEDIAN} AS commission, count(*) AS n
    FROM {_TIMED_QUOTES} GROUP BY 1, 2, 3
), islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY competitor_bank, transfer_country ORDER BY quoted_on)
           - row_number() OVER (PARTITION BY competitor_bank, transfer_country, commission
                                ORDER BY quoted_on) AS island
    FROM daily
)
SELECT competitor_bank, transfer_country, min(quoted_on) AS valid_from,
       lead(min(quoted_on)) OVER (PARTITION BY competitor_bank, transfer_country
                                  ORDER BY min(quoted_on)) AS valid_to,
       commission, sum(n)::BIGINT AS n_quotes
FROM islands GROUP BY competitor_bank, transfer_country, commission, island
"""

QUOTE_VS_TRAILING_MARKET = f"""
SELECT *, count(*) OVER market AS n_market, avg(transfer_commission) OVER market AS market_mean,
       min(transfer_commission) OVER market AS market_min
FROM {_TIMED_QUOTES}
WINDOW market AS (PARTITION BY transfer_country ORDER BY quoted_at
                  RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""
