-- One weighted edge per sender and target pair.
-- DuckDB over views named after the source tables; copies count once.
WITH
txs AS (SELECT DISTINCT * FROM eth_transactions),
edges AS (
  SELECT block_timestamp AS timestamp, from_address, COALESCE(to_address, receipt_contract_address) AS to_wallet_or_contract,
         CAST(value AS HUGEINT) AS value
  FROM txs WHERE from_address IS NOT NULL AND value > 0
)
SELECT from_address, to_wallet_or_contract, COUNT(*) AS edge_count, CAST(CAST(SUM(value) AS VARCHAR) AS DOUBLE) * 1e-18 AS total_eth,
       min(timestamp) AS first_time, max(timestamp) AS last_time
FROM edges GROUP BY 1, 2
