-- Per chain: last stored header, sealed boundary (finalized head capped by it), tip and lag.
WITH b AS (SELECT chain_id, max(block_number) AS last_block FROM chain_blocks GROUP BY chain_id),
     h AS (SELECT chain_id, max(tip_block) AS tip, max(finalized_block) AS fin FROM chain_heads GROUP BY chain_id),
     c AS (SELECT chain_id FROM b UNION SELECT chain_id FROM h)
SELECT c.chain_id, b.last_block,
       CASE WHEN b.last_block IS NULL OR h.fin IS NULL THEN NULL ELSE least(b.last_block, h.fin) END AS sealed_through,
       h.tip, h.tip - b.last_block AS lag_blocks
FROM c LEFT JOIN b USING (chain_id) LEFT JOIN h USING (chain_id)
