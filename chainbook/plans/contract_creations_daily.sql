-- Contracts created per day by create traces that took effect, and distinct creators.
-- DuckDB over views named after the source tables; copies count once.
WITH
traces AS (SELECT DISTINCT * FROM eth_traces)
SELECT CAST(timezone('UTC', block_timestamp) AS DATE) AS date, COUNT(*) AS contracts, COUNT(DISTINCT from_address) AS creators
FROM traces WHERE trace_type = 'create' AND status = 1 AND (call_type IS NULL OR call_type NOT IN ('delegatecall', 'callcode', 'staticcall'))
GROUP BY 1
