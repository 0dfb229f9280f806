-- In and out degree, partners and ether per address.
-- DuckDB over views named after the source tables; copies count once.
WITH
txs AS (SELECT DISTINCT * FROM eth_transactions),
edges AS (
  SELECT block_timestamp AS timestamp, from_address, COALESCE(to_address, receipt_contract_address) AS to_wallet_or_contract,
         CAST(value AS HUGEINT) AS value
  FROM txs WHERE from_address IS NOT NULL AND value > 0
),
outs AS (SELECT from_address AS address, COUNT(*) AS out_edges, COUNT(DISTINCT to_wallet_or_contract) AS out_partners, SUM(value) AS out_wei FROM edges GROUP BY 1),
ins AS (SELECT to_wallet_or_contract AS address, COUNT(*) AS in_edges, COUNT(DISTINCT from_address) AS in_partners, SUM(value) AS in_wei FROM edges WHERE to_wallet_or_contract IS NOT NULL GROUP BY 1)
SELECT COALESCE(o.address, i.address) AS address, COALESCE(out_edges, 0) AS out_edges, COALESCE(in_edges, 0) AS in_edges,
       COALESCE(out_partners, 0) AS out_partners, COALESCE(in_partners, 0) AS in_partners,
       COALESCE(CAST(CAST(out_wei AS VARCHAR) AS DOUBLE) * 1e-18, 0.0) AS out_eth, COALESCE(CAST(CAST(in_wei AS VARCHAR) AS DOUBLE) * 1e-18, 0.0) AS in_eth
FROM outs o FULL OUTER JOIN ins i ON o.address = i.address
