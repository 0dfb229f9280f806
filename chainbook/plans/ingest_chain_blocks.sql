-- Distinct blocks of seven chains, tagged, with their UTC day.
-- DuckDB over views named after the source tables; copies count once.
SELECT DISTINCT chain, hash, number, timestamp, transaction_count, size, CAST(timezone('UTC', timestamp) AS DATE) AS block_date
FROM (
  SELECT 'BTC' AS chain, hash, number, timestamp, transaction_count, size FROM btc_blocks
  UNION ALL
  SELECT 'ETH' AS chain, hash, number, timestamp, transaction_count, size FROM eth_blocks
  UNION ALL
  SELECT 'ETC' AS chain, hash, number, timestamp, transaction_count, size FROM etc_blocks
  UNION ALL
  SELECT 'ZEC' AS chain, hash, number, timestamp, transaction_count, size FROM zec_blocks
  UNION ALL
  SELECT 'DASH' AS chain, hash, number, timestamp, transaction_count, size FROM dash_blocks
  UNION ALL
  SELECT 'BCH' AS chain, hash, number, timestamp, transaction_count, size FROM bch_blocks
  UNION ALL
  SELECT 'LTC' AS chain, hash, number, timestamp, transaction_count, size FROM ltc_blocks
) WHERE hash IS NOT NULL AND timestamp IS NOT NULL
