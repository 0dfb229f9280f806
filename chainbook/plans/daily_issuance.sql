-- Wei issued per day by genesis and reward traces.
-- DuckDB over views named after the source tables; copies count once.
WITH
traces AS (SELECT DISTINCT * FROM eth_traces),
issued AS (
  SELECT CAST(timezone('UTC', block_timestamp) AS DATE) AS date, SUM(CAST(value AS HUGEINT)) AS value
  FROM traces WHERE trace_type IN ('genesis', 'reward') GROUP BY 1
)
SELECT date, CAST(value AS DECIMAL(38,0)) AS value FROM issued
