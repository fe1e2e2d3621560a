-- rate request urls
-- DuckDB SQL over views named after the input tables; load time 2026-01-01 00:00:00 UTC where one is needed.
WITH refs AS (
  SELECT DISTINCT c.source, c.pair, c.currency_id, c.quoted_since, r.url_template
  FROM currency_refs c JOIN rate_sources r ON r.source = c.source AND r.kind = 'xml' AND r.active
  WHERE c.currency_id IS NOT NULL
),
d AS (SELECT CAST(x AS DATE) AS poll_date FROM generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) g(x))
SELECT refs.source, refs.pair, d.poll_date, d.poll_date + 1 AS request_date,
       replace(replace(refs.url_template, '{date}', strftime(d.poll_date + 1, '%d/%m/%Y')), '{currency_id}', refs.currency_id) AS url
FROM refs JOIN d ON d.poll_date >= refs.quoted_since
