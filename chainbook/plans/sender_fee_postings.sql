-- Fees charged to the sender of every transaction.
-- DuckDB over views named after the source tables; copies count once.
WITH
txs AS (SELECT DISTINCT * FROM eth_transactions)
SELECT from_address AS address, CAST(-(CAST(receipt_gas_used AS HUGEINT) * CAST(gas_price AS HUGEINT)) AS DECIMAL(38,0)) AS value, block_timestamp FROM txs
