-- Each miner's blocks, share and rank within the day.
-- DuckDB over views named after the source tables; copies count once.
WITH
blocks AS (SELECT DISTINCT * FROM eth_blocks),
c AS (SELECT miner, CAST(timezone('UTC', timestamp) AS DATE) AS date, COUNT(*) AS blocks FROM blocks GROUP BY 1, 2)
SELECT miner, date, blocks, blocks / SUM(blocks) OVER (PARTITION BY date) AS share,
       ROW_NUMBER() OVER (PARTITION BY date ORDER BY blocks DESC, miner NULLS LAST) AS rank
FROM c
