-- latest rates
-- DuckDB SQL over views named after the input tables; load time 2026-01-01 00:00:00 UTC where one is needed.
WITH m AS (SELECT s.record_source AS source, p.currency_pair_id AS currency_pair, t.rate_type_id AS rate_type,
       s.rate_value AS rate, s.rate_date, s.rate_timestamp
FROM vault_rate_values s
LEFT JOIN vault_links l ON l.link_hk = s.link_hk
LEFT JOIN vault_pairs p ON p.currency_pair_hk = l.currency_pair_hk
LEFT JOIN vault_rate_types t ON t.rate_type_hk = l.rate_type_hk),
r AS (
  SELECT *, row_number() OVER (PARTITION BY source, currency_pair, rate_type
                               ORDER BY rate_timestamp DESC, rate DESC NULLS LAST, rate_date DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY source, currency_pair, rate_type) AS n_rows
  FROM m WHERE currency_pair IS NOT NULL AND rate_type IS NOT NULL
)
SELECT source, currency_pair, rate_type, rate, rate_date, rate_timestamp, n_rows FROM r WHERE rn = 1
