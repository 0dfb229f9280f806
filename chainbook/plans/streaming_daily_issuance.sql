-- Cumulative supply a stream keeps once every trace has arrived.
-- DuckDB over views named after the source tables; copies count once.
WITH
traces AS (SELECT DISTINCT * FROM eth_traces),
issued AS (
  SELECT CAST(timezone('UTC', block_timestamp) AS DATE) AS date, SUM(CAST(value AS HUGEINT)) AS value
  FROM traces WHERE trace_type IN ('genesis', 'reward') GROUP BY 1
)
SELECT date, CAST(CAST(SUM(value) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS VARCHAR) AS DOUBLE) / 1e18 AS supply
FROM issued
