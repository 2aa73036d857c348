-- Observed selectors per chain over canonical logs, flagged when no catalogue entry declares them.
WITH canon AS (
    SELECT DISTINCT l.chain_id, l.block_number, l.log_index, lower(l.address) AS address,
           lower(l.topics[1]) AS topic0
    FROM chain_logs l
    JOIN (SELECT DISTINCT chain_id, block_number, lower(block_hash) AS block_hash FROM chain_blocks) h
      ON l.chain_id = h.chain_id AND l.block_number = h.block_number AND lower(l.block_hash) = h.block_hash
    WHERE NOT coalesce(l.removed, false)
)
SELECT chain_id, topic0, count(*) AS log_count, count(DISTINCT address) AS address_count,
       coalesce(topic0 IN (SELECT lower(topic0) FROM event_signatures), false) AS declared
FROM canon
GROUP BY chain_id, topic0
