-- Distinct rows of eth_blocks with an identifying key, and their UTC day.
-- DuckDB over views named after the source tables; copies count once.
SELECT DISTINCT *, CAST(timezone('UTC', timestamp) AS DATE) AS block_date FROM eth_blocks WHERE number IS NOT NULL AND hash IS NOT NULL AND timestamp IS NOT NULL
