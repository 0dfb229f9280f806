-- Global position of every distinct block by timestamp, then number.
-- DuckDB over views named after the source tables; copies count once.
WITH
blocks AS (SELECT DISTINCT * FROM eth_blocks),
seq AS (SELECT number, hash, timestamp, difficulty, ROW_NUMBER() OVER (ORDER BY timestamp, number) AS rn FROM blocks)
SELECT number, hash, timestamp, difficulty, rn FROM seq
