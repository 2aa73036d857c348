-- Canonical logs of the manifest's fixed contracts from each start block on, tagged with the alias.
WITH hdr AS (SELECT DISTINCT chain_id, block_number, lower(block_hash) AS block_hash FROM chain_blocks),
canon AS (
    SELECT l.chain_id, l.block_number, l.log_index, lower(l.block_hash) AS block_hash,
           any_value(lower(l.transaction_hash)) AS transaction_hash, any_value(lower(l.address)) AS address,
           any_value(list_transform(l.topics, lambda x: lower(x))) AS topics, any_value(lower(l.data)) AS data
    FROM chain_logs l JOIN hdr
      ON l.chain_id = hdr.chain_id AND l.block_number = hdr.block_number AND lower(l.block_hash) = hdr.block_hash
    WHERE NOT coalesce(l.removed, false)
    GROUP BY l.chain_id, l.block_number, l.log_index, lower(l.block_hash)
)
SELECT c.chain_id, c.block_number, c.log_index, c.block_hash, c.transaction_hash, c.address, c.topics, c.data, w.alias
FROM canon c JOIN watched_contracts w
  ON w.chain_id = c.chain_id AND lower(w.address) = c.address AND c.block_number >= w.start_block
