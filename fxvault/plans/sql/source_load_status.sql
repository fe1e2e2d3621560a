-- source load status
-- DuckDB SQL over views named after the input tables; load time 2026-01-01 00:00:00 UTC where one is needed.
WITH late AS (WITH wm AS (SELECT record_source, max(load_date) AS watermark FROM vault_rate_values GROUP BY record_source),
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
SELECT * FROM ql UNION ALL SELECT * FROM fl),
pending AS (WITH wm AS (SELECT record_source, max(load_date) AS watermark FROM vault_rate_values GROUP BY record_source),
g AS (
  SELECT DISTINCT r.source, s.timestamp, s.currency_code, s.purchase_rate, s.sale_rate, NULL::DATE AS rate_date, NULL::DECIMAL(38,18) AS rate
  FROM stage_quotes s JOIN rate_sources r ON r.source = s.exchange_name AND r.kind = 'html'
  UNION ALL
  SELECT DISTINCT r.source, s.timestamp, s.currency_code, NULL, NULL, s.rate_date, s.rate
  FROM stage_fixings s JOIN rate_sources r ON r.source = s.exchange_name AND r.kind = 'xml'
),
p AS (
  SELECT g.source, count(*) AS pending, min(timestamp) AS first_ts, max(timestamp) AS last_ts
  FROM g LEFT JOIN wm ON wm.record_source = g.source
  WHERE g.timestamp > coalesce(wm.watermark, TIMESTAMPTZ '1900-01-01 00:00:00+00') GROUP BY g.source
)
SELECT r.source, coalesce(p.pending, 0) AS pending, p.first_ts, p.last_ts
FROM rate_sources r LEFT JOIN p ON p.source = r.source),
wm AS (SELECT record_source, max(load_date) AS watermark FROM vault_rate_values GROUP BY record_source),
staged AS (
  SELECT exchange_name AS source, 'html' AS kind, max(timestamp) AS last_staged FROM stage_quotes GROUP BY exchange_name
  UNION ALL
  SELECT exchange_name, 'xml', max(timestamp) FROM stage_fixings GROUP BY exchange_name
),
late_n AS (SELECT exchange_name AS source, count(*) AS late FROM late GROUP BY exchange_name),
loaded_ts AS (SELECT record_source AS source, max(rate_timestamp) AS last_loaded_rate_ts FROM vault_rate_values GROUP BY record_source)
SELECT r.source, r.kind, wm.watermark IS NOT NULL AS loaded, coalesce(wm.watermark, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS watermark,
       st.last_staged, coalesce(p.pending, 0) AS pending, coalesce(l.late, 0) AS late, lt.last_loaded_rate_ts
FROM rate_sources r
LEFT JOIN wm ON wm.record_source = r.source
LEFT JOIN staged st ON st.source = r.source AND st.kind = r.kind
LEFT JOIN pending p ON p.source = r.source
LEFT JOIN late_n l ON l.source = r.source
LEFT JOIN loaded_ts lt ON lt.source = r.source
