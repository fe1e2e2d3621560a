-- repeated fixing dates
-- DuckDB SQL over views named after the input tables; load time 2026-01-01 00:00:00 UTC where one is needed.
WITH g AS (SELECT DISTINCT timestamp, exchange_name, currency_code, rate_date, rate FROM stage_fixings)
SELECT exchange_name, currency_code, rate_date, count(*) AS n_polls, count(DISTINCT rate) AS n_rates,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM g WHERE rate_date IS NOT NULL
GROUP BY exchange_name, currency_code, rate_date HAVING count(*) >= 2
