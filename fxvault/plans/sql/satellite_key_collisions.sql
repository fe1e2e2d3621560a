-- satellite key collisions
-- DuckDB SQL over views named after the input tables; load time 2026-01-01 00:00:00 UTC where one is needed.
SELECT exchange_rate_hk, count(DISTINCT link_hk) AS n_links, list_sort(list(DISTINCT record_source)) AS sources
FROM vault_rate_values GROUP BY exchange_rate_hk HAVING count(DISTINCT link_hk) >= 2
