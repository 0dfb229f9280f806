-- Blocks per miner and day, kept when at least two.
-- DuckDB over views named after the source tables; copies count once.
WITH
blocks AS (SELECT DISTINCT * FROM eth_blocks)
SELECT miner, CAST(timezone('UTC', timestamp) AS DATE) AS date, COUNT(miner) AS total_block_reward
FROM blocks WHERE miner IS NOT NULL GROUP BY 1, 2 HAVING COUNT(miner) >= 2 ORDER BY date
