-- stage integrity report
-- DuckDB SQL over views named after the input tables; load time 2026-01-01 00:00:00 UTC where one is needed.
WITH wm AS (SELECT record_source, max(load_date) AS watermark FROM vault_rate_values GROUP BY record_source),
late_q AS (
  SELECT DISTINCT s.rid FROM stage_quotes s JOIN wm ON wm.record_source = s.exchange_name,
       (VALUES ('buy'), ('sell')) t(rate_type)
  WHERE s.timestamp <= wm.watermark AND NOT EXISTS (
    SELECT 1 FROM vault_rate_values v WHERE v.link_hk = md5(s.currency_code || s.exchange_name || t.rate_type)
      AND v.exchange_rate_hk = md5(s.currency_code || t.rate_type || (strftime(timezone('UTC', s.timestamp), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', s.timestamp)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', s.timestamp)) % 1000000 AS VARCHAR), 6, '0'), '0') END || '+00')))
),
late_f AS (
  SELECT DISTINCT s.rid FROM stage_fixings s JOIN wm ON wm.record_source = s.exchange_name
  WHERE s.timestamp <= wm.watermark AND NOT EXISTS (
    SELECT 1 FROM vault_rate_values v WHERE v.link_hk = md5(s.currency_code || s.exchange_name || 'reference')
      AND v.exchange_rate_hk = md5(s.currency_code || 'reference' || (strftime(timezone('UTC', s.timestamp), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', s.timestamp)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', s.timestamp)) % 1000000 AS VARCHAR), 6, '0'), '0') END || '+00')))
)
SELECT 'stage_quotes' AS table_name, count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT timestamp, exchange_name, currency_code, purchase_rate, sale_rate FROM stage_quotes)) AS n_repeats,
       count(*) FILTER (WHERE rid IS NULL OR timestamp IS NULL OR exchange_name IS NULL OR currency_code IS NULL OR purchase_rate IS NULL OR sale_rate IS NULL) AS n_null,
       count(*) FILTER (WHERE length(currency_code) > 6) AS n_long_code,
       count(*) FILTER (WHERE length(exchange_name) > 255) AS n_long_name,
       count(*) FILTER (WHERE (purchase_rate IS NOT NULL AND TRY_CAST(purchase_rate AS DECIMAL(20,6)) IS NULL)
                           OR (sale_rate IS NOT NULL AND TRY_CAST(sale_rate AS DECIMAL(20,6)) IS NULL)) AS n_out_of_range,
       (SELECT count(*) FROM late_q) AS n_late
FROM stage_quotes
UNION ALL
SELECT 'stage_fixings', count(*),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT timestamp, exchange_name, currency_code, rate_date, rate FROM stage_fixings)),
       count(*) FILTER (WHERE rid IS NULL OR timestamp IS NULL OR exchange_name IS NULL OR currency_code IS NULL OR rate_date IS NULL OR rate IS NULL),
       count(*) FILTER (WHERE length(currency_code) > 6),
       count(*) FILTER (WHERE length(exchange_name) > 255),
       count(*) FILTER (WHERE rate IS NOT NULL AND TRY_CAST(rate AS DECIMAL(20,6)) IS NULL),
       (SELECT count(*) FROM late_f)
FROM stage_fixings
