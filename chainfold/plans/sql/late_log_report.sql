-- Fetch delay of each canonical log after its block, in four buckets per chain.
WITH hdr AS (
    SELECT chain_id, block_number, min(lower(block_hash)) AS block_hash, min(block_timestamp) AS block_timestamp
    FROM chain_blocks GROUP BY chain_id, block_number
), canon AS (
    SELECT l.chain_id, l.block_number, lower(l.block_hash) AS block_hash, l.log_index,
           min(l.fetched_at) AS first_fetched_at, any_value(hdr.block_timestamp) AS block_timestamp
    FROM chain_logs l JOIN hdr
      ON l.chain_id = hdr.chain_id AND l.block_number = hdr.block_number AND lower(l.block_hash) = hdr.block_hash
    WHERE NOT coalesce(l.removed, false)
    GROUP BY 1, 2, 3, 4
), d AS (
    SELECT chain_id, epoch_us(first_fetched_at) / 1e6 - block_timestamp AS delay FROM canon
)
SELECT chain_id,
       CASE WHEN delay < 60 THEN 'lt_1m' WHEN delay < 3600 THEN '1m_1h' WHEN delay < 86400 THEN '1h_1d' ELSE 'ge_1d' END AS bucket,
       count(*) AS logs, max(delay) AS max_delay_seconds
FROM d GROUP BY 1, 2
