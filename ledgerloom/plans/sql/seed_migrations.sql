SELECT (record ->> 'level')::BIGINT AS level, (record ->> 'timestamp')::TIMESTAMPTZ AS timestamp,
       record ->> 'block' AS block_hash, record ->> 'kind' AS kind,
       record ->> '$.account.address' AS address,
       (record ->> 'balanceChange')::BIGINT AS balance_change
FROM (SELECT unnest(json_extract(body, '$[*]')) AS record FROM migration_pages)
