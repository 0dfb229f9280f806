-- Blocks whose UTC day is at most 2015-08-06, repeated rows kept.
-- DuckDB over views named after the source tables; copies count once.
SELECT * FROM eth_blocks WHERE CAST(timezone('UTC', timestamp) AS DATE) <= DATE '2015-08-06'
