-- ok responses
-- DuckDB SQL over views named after the input tables; load time 2026-01-01 00:00:00 UTC where one is needed.
SELECT * FROM payloads WHERE status = 200
