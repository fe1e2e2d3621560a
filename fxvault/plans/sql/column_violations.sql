-- column violations
-- DuckDB SQL over views named after the input tables; load time 2026-01-01 00:00:00 UTC where one is needed.
SELECT 'stage_quotes' AS table_name, CAST(rid AS VARCHAR) AS row_key, 'rid' AS column_name, 'not_null' AS rule FROM stage_quotes WHERE rid IS NULL
UNION ALL SELECT 'stage_quotes' AS table_name, CAST(rid AS VARCHAR) AS row_key, 'timestamp' AS column_name, 'not_null' AS rule FROM stage_quotes WHERE timestamp IS NULL
UNION ALL SELECT 'stage_quotes' AS table_name, CAST(rid AS VARCHAR) AS row_key, 'exchange_name' AS column_name, 'not_null' AS rule FROM stage_quotes WHERE exchange_name IS NULL
UNION ALL SELECT 'stage_quotes' AS table_name, CAST(rid AS VARCHAR) AS row_key, 'currency_code' AS column_name, 'not_null' AS rule FROM stage_quotes WHERE currency_code IS NULL
UNION ALL SELECT 'stage_quotes' AS table_name, CAST(rid AS VARCHAR) AS row_key, 'purchase_rate' AS column_name, 'not_null' AS rule FROM stage_quotes WHERE purchase_rate IS NULL
UNION ALL SELECT 'stage_quotes' AS table_name, CAST(rid AS VARCHAR) AS row_key, 'sale_rate' AS column_name, 'not_null' AS rule FROM stage_quotes WHERE sale_rate IS NULL
UNION ALL SELECT 'stage_quotes', CAST(rid AS VARCHAR), 'exchange_name', 'max_length' FROM stage_quotes WHERE length(exchange_name) > 255
UNION ALL SELECT 'stage_quotes', CAST(rid AS VARCHAR), 'currency_code', 'max_length' FROM stage_quotes WHERE length(currency_code) > 6
UNION ALL SELECT 'stage_quotes', CAST(rid AS VARCHAR), 'purchase_rate', 'precision' FROM stage_quotes WHERE purchase_rate IS NOT NULL AND TRY_CAST(purchase_rate AS DECIMAL(20,6)) IS NULL
UNION ALL SELECT 'stage_quotes', CAST(rid AS VARCHAR), 'sale_rate', 'precision' FROM stage_quotes WHERE sale_rate IS NOT NULL AND TRY_CAST(sale_rate AS DECIMAL(20,6)) IS NULL
UNION ALL SELECT 'stage_fixings' AS table_name, CAST(rid AS VARCHAR) AS row_key, 'rid' AS column_name, 'not_null' AS rule FROM stage_fixings WHERE rid IS NULL
UNION ALL SELECT 'stage_fixings' AS table_name, CAST(rid AS VARCHAR) AS row_key, 'timestamp' AS column_name, 'not_null' AS rule FROM stage_fixings WHERE timestamp IS NULL
UNION ALL SELECT 'stage_fixings' AS table_name, CAST(rid AS VARCHAR) AS row_key, 'exchange_name' AS column_name, 'not_null' AS rule FROM stage_fixings WHERE exchange_name IS NULL
UNION ALL SELECT 'stage_fixings' AS table_name, CAST(rid AS VARCHAR) AS row_key, 'currency_code' AS column_name, 'not_null' AS rule FROM stage_fixings WHERE currency_code IS NULL
UNION ALL SELECT 'stage_fixings' AS table_name, CAST(rid AS VARCHAR) AS row_key, 'rate_date' AS column_name, 'not_null' AS rule FROM stage_fixings WHERE rate_date IS NULL
UNION ALL SELECT 'stage_fixings' AS table_name, CAST(rid AS VARCHAR) AS row_key, 'rate' AS column_name, 'not_null' AS rule FROM stage_fixings WHERE rate IS NULL
UNION ALL SELECT 'stage_fixings', CAST(rid AS VARCHAR), 'exchange_name', 'max_length' FROM stage_fixings WHERE length(exchange_name) > 255
UNION ALL SELECT 'stage_fixings', CAST(rid AS VARCHAR), 'currency_code', 'max_length' FROM stage_fixings WHERE length(currency_code) > 6
UNION ALL SELECT 'stage_fixings', CAST(rid AS VARCHAR), 'rate', 'precision' FROM stage_fixings WHERE rate IS NOT NULL AND TRY_CAST(rate AS DECIMAL(20,6)) IS NULL
UNION ALL SELECT 'vault_pairs' AS table_name, CAST(currency_pair_hk AS VARCHAR) AS row_key, 'currency_pair_hk' AS column_name, 'not_null' AS rule FROM vault_pairs WHERE currency_pair_hk IS NULL
UNION ALL SELECT 'vault_pairs', CAST(currency_pair_hk AS VARCHAR), 'currency_pair_id', 'max_length' FROM vault_pairs WHERE length(currency_pair_id) > 10
UNION ALL SELECT 'vault_pairs', CAST(currency_pair_hk AS VARCHAR), 'record_source', 'max_length' FROM vault_pairs WHERE length(record_source) > 100
UNION ALL SELECT 'vault_rate_types' AS table_name, CAST(rate_type_hk AS VARCHAR) AS row_key, 'rate_type_hk' AS column_name, 'not_null' AS rule FROM vault_rate_types WHERE rate_type_hk IS NULL
UNION ALL SELECT 'vault_rate_types', CAST(rate_type_hk AS VARCHAR), 'rate_type_id', 'max_length' FROM vault_rate_types WHERE length(rate_type_id) > 20
UNION ALL SELECT 'vault_rate_types', CAST(rate_type_hk AS VARCHAR), 'record_source', 'max_length' FROM vault_rate_types WHERE length(record_source) > 100
UNION ALL SELECT 'vault_links' AS table_name, CAST(link_hk AS VARCHAR) AS row_key, 'link_hk' AS column_name, 'not_null' AS rule FROM vault_links WHERE link_hk IS NULL
UNION ALL SELECT 'vault_links', CAST(link_hk AS VARCHAR), 'record_source', 'max_length' FROM vault_links WHERE length(record_source) > 100
UNION ALL SELECT 'vault_rate_values' AS table_name, CAST(exchange_rate_hk AS VARCHAR) AS row_key, 'exchange_rate_hk' AS column_name, 'not_null' AS rule FROM vault_rate_values WHERE exchange_rate_hk IS NULL
UNION ALL SELECT 'vault_rate_values', CAST(exchange_rate_hk AS VARCHAR), 'record_source', 'max_length' FROM vault_rate_values WHERE length(record_source) > 100
