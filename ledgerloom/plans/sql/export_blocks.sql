-- uses: fetched_contents
SELECT level, proto, predecessor, timestamp, validation_pass, operations_hash, fitness, context,
       protocol, chain_id, block_hash, metadata.nonce_hash, metadata.consumed_gas, metadata.baker,
       metadata.voting_period_kind, metadata."cycle", metadata.cycle_position,
       metadata.voting_period, metadata.voting_period_position, metadata.expected_commitment,
       len(operations) AS number_of_operation_groups,
       (SELECT count(*) FROM fetched_contents c WHERE c.block_hash = b.block_hash)
           AS number_of_operations
FROM fetched_blocks b
