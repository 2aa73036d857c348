-- Per chain and block: feed rows that are not canonical (hash not the stored header's, or retracted).
WITH hdr AS (SELECT DISTINCT chain_id, block_number, lower(block_hash) AS block_hash FROM chain_blocks),
flag AS (
    SELECT l.chain_id, l.block_number, lower(l.block_hash) AS block_hash, l.log_index, l.removed, l.fetched_at,
           (h.block_hash IS NOT NULL AND NOT coalesce(l.removed, false)) AS canonical
    FROM chain_logs l
    LEFT JOIN hdr h
      ON h.chain_id = l.chain_id AND h.block_number = l.block_number AND h.block_hash = lower(l.block_hash)
)
SELECT chain_id, block_number, count(*) AS rows,
       count(DISTINCT (block_hash, log_index)) AS orphaned_logs, count(DISTINCT block_hash) AS foreign_hashes,
       count(*) FILTER (WHERE removed) AS retractions,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM flag
WHERE NOT canonical
GROUP BY chain_id, block_number
