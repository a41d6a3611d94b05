-- uses: fetched_blocks
WITH grouped AS (
    SELECT level, timestamp, block_hash, block_date, unnest(operations) AS members,
           generate_subscripts(operations, 1) - 1 AS operation_group_index
    FROM fetched_blocks
), batches AS (
    SELECT * EXCLUDE (members), unnest(members) AS batch,
           generate_subscripts(members, 1) - 1 AS operation_index
    FROM grouped
), outer_contents AS (
    SELECT * EXCLUDE (batch), batch.branch, batch.signature, batch.hash AS operation_hash,
           unnest(batch.contents) AS c, generate_subscripts(batch.contents, 1) - 1 AS content_index
    FROM batches
), inner_contents AS (
    SELECT * EXCLUDE (c), unnest(c.internal) AS i,
           generate_subscripts(c.internal, 1) - 1 AS internal_operation_index
    FROM outer_contents
)
SELECT * EXCLUDE (c), unnest(c) FROM outer_contents WHERE c IS NOT NULL
UNION ALL BY NAME
SELECT * EXCLUDE (i), unnest(i) FROM inner_contents WHERE i IS NOT NULL
