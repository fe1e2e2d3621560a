-- duplicate keys
-- DuckDB SQL over views named after the input tables; load time 2026-01-01 00:00:00 UTC where one is needed.
SELECT 'stage_quotes' AS table_name, rid AS key_value, count(*) AS n_rows FROM stage_quotes WHERE rid IS NOT NULL GROUP BY rid HAVING count(*) > 1
UNION ALL SELECT 'stage_fixings', rid, count(*) FROM stage_fixings WHERE rid IS NOT NULL GROUP BY rid HAVING count(*) > 1
UNION ALL SELECT 'vault_pairs', currency_pair_hk, count(*) FROM vault_pairs WHERE currency_pair_hk IS NOT NULL GROUP BY currency_pair_hk HAVING count(*) > 1
UNION ALL SELECT 'vault_rate_types', rate_type_hk, count(*) FROM vault_rate_types WHERE rate_type_hk IS NOT NULL GROUP BY rate_type_hk HAVING count(*) > 1
UNION ALL SELECT 'vault_links', link_hk, count(*) FROM vault_links WHERE link_hk IS NOT NULL GROUP BY link_hk HAVING count(*) > 1
UNION ALL SELECT 'vault_rate_values', link_hk || '|' || exchange_rate_hk, count(*) FROM vault_rate_values
  WHERE link_hk IS NOT NULL AND exchange_rate_hk IS NOT NULL GROUP BY link_hk, exchange_rate_hk HAVING count(*) > 1
