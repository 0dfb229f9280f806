-- Daily sum of transaction counts per chain.
-- DuckDB over views named after the source tables; copies count once.
SELECT 'BTC' AS chain, CAST(timezone('UTC', day) AS TIMESTAMPTZ) AS day, CAST(n AS BIGINT) AS transaction_count FROM (SELECT date_trunc('day', timezone('UTC', timestamp)) AS day, SUM(transaction_count) AS n FROM (SELECT DISTINCT hash, timestamp, transaction_count FROM btc_blocks) GROUP BY 1)
UNION ALL
SELECT 'ETH' AS chain, CAST(timezone('UTC', day) AS TIMESTAMPTZ) AS day, CAST(n AS BIGINT) AS transaction_count FROM (SELECT date_trunc('day', timezone('UTC', timestamp)) AS day, SUM(transaction_count) AS n FROM (SELECT DISTINCT hash, timestamp, transaction_count FROM eth_blocks) GROUP BY 1)
UNION ALL
SELECT 'ETC' AS chain, CAST(timezone('UTC', day) AS TIMESTAMPTZ) AS day, CAST(n AS BIGINT) AS transaction_count FROM (SELECT date_trunc('day', timezone('UTC', timestamp)) AS day, SUM(transaction_count) AS n FROM (SELECT DISTINCT hash, timestamp, transaction_count FROM etc_blocks) GROUP BY 1)
UNION ALL
SELECT 'ZEC' AS chain, CAST(timezone('UTC', day) AS TIMESTAMPTZ) AS day, CAST(n AS BIGINT) AS transaction_count FROM (SELECT date_trunc('day', timezone('UTC', timestamp)) AS day, SUM(transaction_count) AS n FROM (SELECT DISTINCT hash, timestamp, transaction_count FROM zec_blocks) GROUP BY 1)
UNION ALL
SELECT 'DASH' AS chain, CAST(timezone('UTC', day) AS TIMESTAMPTZ) AS day, CAST(n AS BIGINT) AS transaction_count FROM (SELECT date_trunc('day', timezone('UTC', timestamp)) AS day, SUM(transaction_count) AS n FROM (SELECT DISTINCT hash, timestamp, transaction_count FROM dash_blocks) GROUP BY 1)
UNION ALL
SELECT 'BCH' AS chain, CAST(timezone('UTC', day) AS TIMESTAMPTZ) AS day, CAST(n AS BIGINT) AS transaction_count FROM (SELECT date_trunc('day', timezone('UTC', timestamp)) AS day, SUM(transaction_count) AS n FROM (SELECT DISTINCT hash, timestamp, transaction_count FROM bch_blocks) GROUP BY 1)
UNION ALL
SELECT 'LTC' AS chain, CAST(timezone('UTC', day) AS TIMESTAMPTZ) AS day, CAST(n AS BIGINT) AS transaction_count FROM (SELECT date_trunc('day', timezone('UTC', timestamp)) AS day, SUM(transaction_count) AS n FROM (SELECT DISTINCT hash, timestamp, transaction_count FROM ltc_blocks) GROUP BY 1)
