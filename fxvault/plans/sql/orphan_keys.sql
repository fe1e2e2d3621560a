-- orphan keys
-- DuckDB SQL over views named after the input tables; load time 2026-01-01 00:00:00 UTC where one is needed.
SELECT 'link_pair' AS relation, currency_pair_hk AS key_value, count(*) AS n_rows FROM vault_links
  WHERE currency_pair_hk IS NOT NULL AND currency_pair_hk NOT IN (SELECT currency_pair_hk FROM vault_pairs WHERE currency_pair_hk IS NOT NULL)
  GROUP BY currency_pair_hk
UNION ALL SELECT 'link_rate_type', rate_type_hk, count(*) FROM vault_links
  WHERE rate_type_hk IS NOT NULL AND rate_type_hk NOT IN (SELECT rate_type_hk FROM vault_rate_types WHERE rate_type_hk IS NOT NULL)
  GROUP BY rate_type_hk
UNION ALL SELECT 'satellite_link', link_hk, count(*) FROM vault_rate_values
  WHERE link_hk IS NOT NULL AND link_hk NOT IN (SELECT link_hk FROM vault_links WHERE link_hk IS NOT NULL)
  GROUP BY link_hk
