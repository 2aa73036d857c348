-- Headers that have a stored parent block, and how many of those parent links are broken.
WITH h AS (
    SELECT chain_id, block_number, min(lower(block_hash)) AS block_hash, min(lower(parent_hash)) AS parent_hash
    FROM chain_blocks GROUP BY chain_id, block_number
)
SELECT h.chain_id, count(*) AS headers, count(p.block_hash) AS pairs_checked,
       count(*) FILTER (WHERE p.block_hash IS NOT NULL AND h.parent_hash <> p.block_hash) AS broken_links
FROM h LEFT JOIN h p ON p.chain_id = h.chain_id AND p.block_number = h.block_number - 1
GROUP BY h.chain_id
