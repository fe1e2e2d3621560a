-- late stage rows
-- DuckDB SQL over views named after the input tables; load time 2026-01-01 00:00:00 UTC where one is needed.
WITH wm AS (SELECT record_source, max(load_date) AS watermark FROM vault_rate_values GROUP BY record_source),
qg AS (SELECT DISTINCT timestamp, exchange_name, currency_code, purchase_rate, sale_rate FROM stage_quotes),
fg AS (SELECT DISTINCT timestamp, exchange_name, currency_code, rate_date, rate FROM stage_fixings),
ql AS (
  SELECT 'quote' AS kind, g.exchange_name, g.currency_code, g.timestamp, wm.watermark
  FROM qg g JOIN wm ON wm.record_source = g.exchange_name
  WHERE g.timestamp <= wm.watermark AND EXISTS (
    SELECT 1 FROM (VALUES ('buy'), ('sell')) t(rate_type)
    WHERE NOT EXISTS (SELECT 1 FROM vault_rate_values v
                      WHERE v.link_hk = md5(g.currency_code || g.exchange_name || t.rate_type)
                        AND v.exchange_rate_hk = md5(g.currency_code || t.rate_type || (strftime(timezone('UTC', g.timestamp), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', g.timestamp)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', g.timestamp)) % 1000000 AS VARCHAR), 6, '0'), '0') END || '+00'))))
),
fl AS (
  SELECT 'fixing' AS kind, g.exchange_name, g.currency_code, g.timestamp, wm.watermark
  FROM fg g JOIN wm ON wm.record_source = g.exchange_name
  WHERE g.timestamp <= wm.watermark AND NOT EXISTS (
    SELECT 1 FROM vault_rate_values v
    WHERE v.link_hk = md5(g.currency_code || g.exchange_name || 'reference')
      AND v.exchange_rate_hk = md5(g.currency_code || 'reference' || (strftime(timezone('UTC', g.timestamp), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(timezone('UTC', g.timestamp)) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(timezone('UTC', g.timestamp)) % 1000000 AS VARCHAR), 6, '0'), '0') END || '+00')))
)
SELECT * FROM ql UNION ALL SELECT * FROM fl
