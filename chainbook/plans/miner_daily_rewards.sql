-- Ether each recipient earned per day from rewards and fees.
-- DuckDB over views named after the source tables; copies count once.
WITH
traces AS (SELECT DISTINCT * FROM eth_traces),
txs AS (SELECT DISTINCT * FROM eth_transactions),
blocks AS (SELECT DISTINCT * FROM eth_blocks),
rewards AS (SELECT to_address AS miner, CAST(timezone('UTC', block_timestamp) AS DATE) AS date, SUM(CAST(value AS HUGEINT)) AS reward FROM traces WHERE trace_type = 'reward' GROUP BY 1, 2),
fees AS (SELECT address AS miner, CAST(timezone('UTC', block_timestamp) AS DATE) AS date, SUM(value) AS fee FROM (SELECT b.miner AS address, SUM(CAST(t.receipt_gas_used AS HUGEINT) * CAST(t.gas_price AS HUGEINT)) AS value, b.timestamp AS block_timestamp
  FROM txs t JOIN blocks b ON b.number = t.block_number AND b.timestamp = t.block_timestamp
  GROUP BY b.miner, b.timestamp) GROUP BY 1, 2),
mined AS (SELECT miner, CAST(timezone('UTC', timestamp) AS DATE) AS date, COUNT(*) AS blocks FROM blocks GROUP BY 1, 2),
keys AS (SELECT miner, date FROM rewards UNION SELECT miner, date FROM fees)
SELECT k.miner, k.date, COALESCE(m.blocks, 0) AS blocks,
       CAST(CAST(COALESCE(r.reward, 0) AS VARCHAR) AS DOUBLE) * 1e-18 AS reward_eth, CAST(CAST(COALESCE(f.fee, 0) AS VARCHAR) AS DOUBLE) * 1e-18 AS fee_eth
FROM keys k
LEFT JOIN rewards r ON r.miner IS NOT DISTINCT FROM k.miner AND r.date = k.date
LEFT JOIN fees f ON f.miner IS NOT DISTINCT FROM k.miner AND f.date = k.date
LEFT JOIN mined m ON m.miner IS NOT DISTINCT FROM k.miner AND m.date = k.date
