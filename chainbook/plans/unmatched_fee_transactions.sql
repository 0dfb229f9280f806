-- Transactions whose fee no miner receives.
-- DuckDB over views named after the source tables; copies count once.
WITH
txs AS (SELECT DISTINCT * FROM eth_transactions),
blocks AS (SELECT DISTINCT * FROM eth_blocks)
SELECT hash, block_number, block_timestamp, CAST(CAST(receipt_gas_used AS HUGEINT) * CAST(gas_price AS HUGEINT) AS DECIMAL(38,0)) AS fee FROM txs t
WHERE NOT EXISTS (SELECT 1 FROM blocks b WHERE b.number = t.block_number AND b.timestamp = t.block_timestamp)
