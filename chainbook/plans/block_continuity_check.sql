-- Blocks whose parent is missing or disagrees.
-- DuckDB over views named after the source tables; copies count once.
WITH
blocks AS (SELECT DISTINCT * FROM eth_blocks)
SELECT b.number, b.parent_hash,
       CASE WHEN p.number IS NULL THEN 'missing_parent' ELSE 'hash_mismatch' END AS issue
FROM blocks b LEFT JOIN blocks p ON p.number = b.number - 1
WHERE b.number > 0 AND (p.number IS NULL OR p.hash IS DISTINCT FROM b.parent_hash)
