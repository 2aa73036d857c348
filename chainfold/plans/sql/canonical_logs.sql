-- Canonical logs: the header of the block has the log's hash and the row is not retracted;
-- copies collapse to one row per (chain_id, block_hash, log_index) with the earliest fetch.
WITH hdr AS (
    SELECT DISTINCT chain_id, block_number, lower(block_hash) AS block_hash FROM chain_blocks
), l AS (
    SELECT chain_id, block_number, lower(block_hash) AS block_hash, log_index,
           lower(transaction_hash) AS transaction_hash, transaction_index, lower(address) AS address,
           list_transform(topics, lambda x: lower(x)) AS topics, lower(data) AS data, fetched_at, removed
    FROM chain_logs
)
SELECT l.chain_id, l.block_number, l.block_hash, l.log_index,
       any_value(l.transaction_hash) AS transaction_hash, any_value(l.transaction_index) AS transaction_index,
       any_value(l.address) AS address, any_value(l.topics) AS topics, any_value(l.data) AS data,
       min(l.fetched_at) AS first_fetched_at
FROM l JOIN hdr ON l.chain_id = hdr.chain_id AND l.block_number = hdr.block_number AND l.block_hash = hdr.block_hash
WHERE NOT coalesce(l.removed, false)
GROUP BY l.chain_id, l.block_number, l.block_hash, l.log_index
