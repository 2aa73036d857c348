-- Settlement-asset balance per holder: canonical Transfer logs of the settlement_asset contract
-- (from its start block, three topics, one data word), each crediting `to` and debiting `from`.
-- Values wider than 38 digits count as NULL and are skipped; a self-transfer is one zero leg.
WITH hdr AS (SELECT DISTINCT chain_id, block_number, lower(block_hash) AS block_hash FROM chain_blocks),
canon AS (
    SELECT l.chain_id, l.block_number, l.log_index, lower(l.block_hash) AS block_hash,
           any_value(lower(l.address)) AS address,
           any_value(list_transform(l.topics, lambda x: lower(x))) AS topics, any_value(lower(l.data)) AS data
    FROM chain_logs l JOIN hdr
      ON l.chain_id = hdr.chain_id AND l.block_number = hdr.block_number AND lower(l.block_hash) = hdr.block_hash
    WHERE NOT coalesce(l.removed, false)
    GROUP BY l.chain_id, l.block_number, l.log_index, lower(l.block_hash)
),
transfers AS (
    SELECT c.chain_id, '0x' || substr(c.topics[2], 27, 40) AS sender, '0x' || substr(c.topics[3], 27, 40) AS receiver,
           substr(c.data, 3, 64) AS w
    FROM canon c
    JOIN watched_contracts wc
      ON wc.chain_id = c.chain_id AND lower(wc.address) = c.address AND wc.alias = 'settlement_asset'
     AND c.block_number >= wc.start_block
    JOIN event_signatures s
      ON s.abi_name = wc.abi_name AND s.event_name = 'Transfer' AND lower(s.topic0) = c.topics[1]
    WHERE len(c.topics) = 3 AND length(c.data) = 66 AND regexp_full_match(c.data, '0x[0-9a-f]{64}')
),
valued AS (
    SELECT chain_id, sender, receiver,
           CASE WHEN substr(w, 1, 32) <> repeat('0', 32) THEN NULL
                ELSE ('0x' || substr(w, 33, 16))::UBIGINT::UHUGEINT * 18446744073709551616::UHUGEINT
                     + ('0x' || substr(w, 49, 16))::UBIGINT::UHUGEINT END AS v
    FROM transfers
),
num AS (
    SELECT chain_id, sender, receiver,
           CASE WHEN v > 99999999999999999999999999999999999999::UHUGEINT THEN NULL ELSE v::HUGEINT END AS v
    FROM valued
),
legs AS (
    SELECT chain_id, sender AS holder, -v AS delta FROM num WHERE sender <> receiver
    UNION ALL SELECT chain_id, receiver AS holder, v AS delta FROM num WHERE sender <> receiver
    UNION ALL SELECT chain_id, receiver AS holder, v - v AS delta FROM num WHERE sender = receiver
)
SELECT chain_id, holder, CAST(coalesce(sum(delta), 0) AS DECIMAL(38, 0)) AS balance, count(*) AS transfers
FROM legs
WHERE holder <> '0x0000000000000000000000000000000000000000'
GROUP BY chain_id, holder
