-- stage observations
-- DuckDB SQL over views named after the input tables; load time 2026-01-01 00:00:00 UTC where one is needed.
WITH q AS (SELECT DISTINCT timestamp, exchange_name, currency_code, purchase_rate, sale_rate FROM stage_quotes),
f AS (SELECT DISTINCT timestamp, exchange_name, currency_code, rate_date, rate FROM stage_fixings)
SELECT exchange_name AS source, currency_code AS pair, 'buy' AS rate_type, purchase_rate AS rate,
       CAST(timezone('UTC', timestamp) AS DATE) AS rate_date, timestamp AS rate_timestamp FROM q
UNION ALL
SELECT exchange_name, currency_code, 'sell', sale_rate, CAST(timezone('UTC', timestamp) AS DATE), timestamp FROM q
UNION ALL
SELECT exchange_name, currency_code, 'reference', rate, rate_date, timestamp FROM f
