-- Ether paid to miners per day as rewards and as fees, and the fees' share.
-- DuckDB over views named after the source tables; copies count once.
WITH
traces AS (SELECT DISTINCT * FROM eth_traces),
txs AS (SELECT DISTINCT * FROM eth_transactions),
blocks AS (SELECT DISTINCT * FROM eth_blocks),
rewards AS (SELECT CAST(timezone('UTC', block_timestamp) AS DATE) AS date, SUM(CAST(value AS HUGEINT)) AS reward FROM traces WHERE trace_type = 'reward' GROUP BY 1),
fees AS (SELECT CAST(timezone('UTC', b.timestamp) AS DATE) AS date, SUM(CAST(t.receipt_gas_used AS HUGEINT) * CAST(t.gas_price AS HUGEINT)) AS fee
  FROM txs t JOIN blocks b ON b.number = t.block_number AND b.timestamp = t.block_timestamp GROUP BY 1),
days AS (SELECT COALESCE(r.date, f.date) AS date, COALESCE(r.reward, 0) AS reward, COALESCE(f.fee, 0) AS fee
  FROM rewards r FULL OUTER JOIN fees f ON r.date = f.date)
SELECT date,
       CAST(CAST(reward AS VARCHAR) AS DOUBLE) * 1e-18 AS reward_eth,
       CAST(CAST(fee AS VARCHAR) AS DOUBLE) * 1e-18 AS fee_eth,
       CASE WHEN reward + fee > 0 THEN CAST(CAST(fee AS VARCHAR) AS DOUBLE) / CAST(CAST(reward + fee AS VARCHAR) AS DOUBLE) END AS fee_share
FROM days ORDER BY date
