-- hub rate type delta
-- DuckDB SQL over views named after the input tables; load time 2026-01-01 00:00:00 UTC where one is needed.
WITH d AS (SELECT unnest(rate_types) AS rate_type, source FROM rate_sources)
SELECT md5(rate_type) AS rate_type_hk, rate_type AS rate_type_id, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS load_date, min(source) AS record_source
FROM d WHERE md5(rate_type) NOT IN (SELECT rate_type_hk FROM vault_rate_types WHERE rate_type_hk IS NOT NULL)
GROUP BY rate_type
