-- pending stage rows
-- DuckDB SQL over views named after the input tables; load time 2026-01-01 00:00:00 UTC where one is needed.
WITH wm AS (SELECT record_source, max(load_date) AS watermark FROM vault_rate_values GROUP BY record_source),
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
FROM rate_sources r LEFT JOIN p ON p.source = r.source
