-- Stored and distinct rows per source table.
-- DuckDB over views named after the source tables; copies count once.
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS repeated FROM (
  SELECT 'eth_blocks' AS table_name, (SELECT COUNT(*) FROM eth_blocks) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM eth_blocks)) AS distinct_rows
  UNION ALL SELECT 'eth_transactions' AS table_name, (SELECT COUNT(*) FROM eth_transactions) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM eth_transactions)) AS distinct_rows
  UNION ALL SELECT 'eth_traces' AS table_name, (SELECT COUNT(*) FROM eth_traces) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM eth_traces)) AS distinct_rows
  UNION ALL SELECT 'etc_blocks' AS table_name, (SELECT COUNT(*) FROM etc_blocks) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM etc_blocks)) AS distinct_rows
  UNION ALL SELECT 'btc_blocks' AS table_name, (SELECT COUNT(*) FROM btc_blocks) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM btc_blocks)) AS distinct_rows
  UNION ALL SELECT 'bch_blocks' AS table_name, (SELECT COUNT(*) FROM bch_blocks) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bch_blocks)) AS distinct_rows
  UNION ALL SELECT 'ltc_blocks' AS table_name, (SELECT COUNT(*) FROM ltc_blocks) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM ltc_blocks)) AS distinct_rows
  UNION ALL SELECT 'dash_blocks' AS table_name, (SELECT COUNT(*) FROM dash_blocks) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM dash_blocks)) AS distinct_rows
  UNION ALL SELECT 'zec_blocks' AS table_name, (SELECT COUNT(*) FROM zec_blocks) AS rows, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM zec_blocks)) AS distinct_rows
)
