-- Edges, ether moved, senders and targets per day.
-- DuckDB over views named after the source tables; copies count once.
WITH
txs AS (SELECT DISTINCT * FROM eth_transactions),
edges AS (
  SELECT block_timestamp AS timestamp, from_address, COALESCE(to_address, receipt_contract_address) AS to_wallet_or_contract,
         CAST(value AS HUGEINT) AS value
  FROM txs WHERE from_address IS NOT NULL AND value > 0
)
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS date, COUNT(*) AS edges, CAST(CAST(SUM(value) AS VARCHAR) AS DOUBLE) * 1e-18 AS eth_moved,
       COUNT(DISTINCT from_address) AS senders, COUNT(DISTINCT to_wallet_or_contract) AS targets
FROM edges GROUP BY 1
