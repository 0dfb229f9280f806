-- Trace inflows to non-null payees.
-- DuckDB over views named after the source tables; copies count once.
WITH
traces AS (SELECT DISTINCT * FROM eth_traces)
SELECT to_address AS address, CAST(value AS DECIMAL(38,0)) AS value, block_timestamp
  FROM traces WHERE to_address IS NOT NULL AND status = 1 AND (call_type IS NULL OR call_type NOT IN ('delegatecall', 'callcode', 'staticcall'))
