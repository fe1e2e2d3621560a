-- publish mart view
-- DuckDB SQL over views named after the input tables; load time 2026-01-01 00:00:00 UTC where one is needed.
SELECT s.record_source AS source, p.currency_pair_id AS currency_pair, t.rate_type_id AS rate_type,
       s.rate_value AS rate, s.rate_date, s.rate_timestamp
FROM vault_rate_values s
LEFT JOIN vault_links l ON l.link_hk = s.link_hk
LEFT JOIN vault_pairs p ON p.currency_pair_hk = l.currency_pair_hk
LEFT JOIN vault_rate_types t ON t.rate_type_hk = l.rate_type_hk
ORDER BY rate_date DESC NULLS FIRST, rate_timestamp DESC NULLS FIRST, source ASC NULLS LAST, currency_pair ASC NULLS LAST, rate_type ASC NULLS LAST
