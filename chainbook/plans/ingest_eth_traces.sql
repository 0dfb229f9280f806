-- Distinct rows of eth_traces with an identifying key, and their UTC day.
-- DuckDB over views named after the source tables; copies count once.
SELECT DISTINCT *, CAST(timezone('UTC', block_timestamp) AS DATE) AS block_date FROM eth_traces WHERE trace_id IS NOT NULL AND block_number IS NOT NULL AND block_timestamp IS NOT NULL
