-- fixing effective date
-- DuckDB SQL over views named after the input tables; load time 2026-01-01 00:00:00 UTC where one is needed.
SELECT DISTINCT p.payload_id, p.fetched_at,
       CAST(timezone('UTC', p.fetched_at) AS DATE) + 1 AS effective_date,
       strftime(CAST(timezone('UTC', p.fetched_at) AS DATE) + 1, '%d/%m/%Y') AS date_text
FROM payloads p JOIN rate_sources r ON r.source = p.source AND r.kind = 'xml'
