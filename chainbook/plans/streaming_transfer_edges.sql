-- The edge table a stream appends to, with each transaction's hash.
-- DuckDB over views named after the source tables; copies count once.
WITH
txs AS (SELECT DISTINCT * FROM eth_transactions),
edges AS (
  SELECT hash, block_timestamp AS timestamp, from_address, COALESCE(to_address, receipt_contract_address) AS to_wallet_or_contract,
         CAST(value AS HUGEINT) AS value
  FROM txs WHERE from_address IS NOT NULL AND value > 0
)
SELECT hash, timestamp, from_address, to_wallet_or_contract, CAST(CAST(value AS VARCHAR) AS DOUBLE) * 1e-18 AS eth_value FROM edges
