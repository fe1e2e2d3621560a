-- source watermark
-- DuckDB SQL over views named after the input tables; load time 2026-01-01 00:00:00 UTC where one is needed.
WITH wm AS (SELECT record_source, max(load_date) AS watermark FROM vault_rate_values GROUP BY record_source)
SELECT r.source, coalesce(wm.watermark, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS watermark, wm.watermark IS NOT NULL AS loaded
FROM rate_sources r LEFT JOIN wm ON wm.record_source = r.source
