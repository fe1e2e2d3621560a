-- key vectors
-- DuckDB SQL over views named after the input tables; load time 2026-01-01 00:00:00 UTC where one is needed.
WITH o AS (
  SELECT DISTINCT exchange_name AS source, currency_code AS pair, t.rate_type, timestamp AS rate_timestamp
  FROM stage_quotes, (VALUES ('buy'), ('sell')) t(rate_type)
  UNION
  SELECT DISTINCT exchange_name, currency_code, 'reference', timestamp FROM stage_fixings
)
SELECT source, pair, rate_type, rate_timestamp, (strftime(timezone('UTC', rate_timestamp), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', rate_timestamp)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', rate_timestamp)) % 1000000 AS VARCHAR), 6, '0'), '0') END || '+00') AS ts_text,
       md5(pair) AS currency_pair_hk, md5(rate_type) AS rate_type_hk, md5(pair || source || rate_type) AS link_hk,
       md5(pair || rate_type || (strftime(timezone('UTC', rate_timestamp), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', rate_timestamp)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', rate_timestamp)) % 1000000 AS VARCHAR), 6, '0'), '0') END || '+00')) AS exchange_rate_hk
FROM o
