-- batch key conflicts
-- DuckDB SQL over views named after the input tables; load time 2026-01-01 00:00:00 UTC where one is needed.
WITH wm AS (SELECT record_source, max(load_date) AS watermark FROM vault_rate_values GROUP BY record_source),
q AS (
  SELECT DISTINCT s.timestamp, s.exchange_name, s.currency_code, s.purchase_rate, s.sale_rate
  FROM stage_quotes s LEFT JOIN wm ON wm.record_source = s.exchange_name
  WHERE rid IS NOT NULL AND timestamp IS NOT NULL AND exchange_name IS NOT NULL AND currency_code IS NOT NULL AND purchase_rate IS NOT NULL AND sale_rate IS NOT NULL AND length(currency_code) <= 6 AND length(exchange_name) <= 255 AND TRY_CAST(purchase_rate AS DECIMAL(20,6)) IS NOT NULL AND TRY_CAST(sale_rate AS DECIMAL(20,6)) IS NOT NULL AND s.exchange_name IN (SELECT source FROM rate_sources WHERE kind = 'html') AND s.timestamp > coalesce(wm.watermark, TIMESTAMPTZ '1900-01-01 00:00:00+00')
),
f AS (
  SELECT DISTINCT s.timestamp, s.exchange_name, s.currency_code, s.rate_date, s.rate
  FROM stage_fixings s LEFT JOIN wm ON wm.record_source = s.exchange_name
  WHERE rid IS NOT NULL AND timestamp IS NOT NULL AND exchange_name IS NOT NULL AND currency_code IS NOT NULL AND rate_date IS NOT NULL AND rate IS NOT NULL AND length(currency_code) <= 6 AND length(exchange_name) <= 255 AND TRY_CAST(rate AS DECIMAL(20,6)) IS NOT NULL AND s.exchange_name IN (SELECT source FROM rate_sources WHERE kind = 'xml') AND s.timestamp > coalesce(wm.watermark, TIMESTAMPTZ '1900-01-01 00:00:00+00')
),
obs AS (
  SELECT exchange_name AS source, currency_code AS pair, 'buy' AS rate_type, purchase_rate AS rate,
         CAST(timezone('UTC', timestamp) AS DATE) AS rate_date, timestamp AS rate_timestamp FROM q
  UNION ALL
  SELECT exchange_name, currency_code, 'sell', sale_rate, CAST(timezone('UTC', timestamp) AS DATE), timestamp FROM q
  UNION ALL
  SELECT exchange_name, currency_code, 'reference', rate, rate_date, timestamp FROM f
),
keyed AS (
  SELECT source, pair, rate_type, CAST(rate AS DECIMAL(20,6)) AS rate_value, rate_date, rate_timestamp,
         md5(pair) AS currency_pair_hk, md5(rate_type) AS rate_type_hk,
         md5(pair || source || rate_type) AS link_hk,
         md5(pair || rate_type || (strftime(timezone('UTC', rate_timestamp), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', rate_timestamp)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', rate_timestamp)) % 1000000 AS VARCHAR), 6, '0'), '0') END || '+00')) AS exchange_rate_hk
  FROM obs
),
cand AS (
  SELECT link_hk, exchange_rate_hk, count(DISTINCT rate_value) AS n_rates, min(rate_value) AS rate_value,
         min(rate_date) AS rate_date, min(rate_timestamp) AS rate_timestamp, min(source) AS source,
         min(pair) AS pair, min(rate_type) AS rate_type
  FROM keyed GROUP BY link_hk, exchange_rate_hk
)
SELECT link_hk, exchange_rate_hk, source, pair, rate_type, rate_timestamp, n_rates FROM cand WHERE n_rates > 1
