-- Fees credited to miners per miner and block timestamp.
-- DuckDB over views named after the source tables; copies count once.
WITH
txs AS (SELECT DISTINCT * FROM eth_transactions),
blocks AS (SELECT DISTINCT * FROM eth_blocks)
SELECT address, CAST(value AS DECIMAL(38,0)) AS value, block_timestamp FROM (SELECT b.miner AS address, SUM(CAST(t.receipt_gas_used AS HUGEINT) * CAST(t.gas_price AS HUGEINT)) AS value, b.timestamp AS block_timestamp
  FROM txs t JOIN blocks b ON b.number = t.block_number AND b.timestamp = t.block_timestamp
  GROUP BY b.miner, b.timestamp)
