SELECT DISTINCT ON (block_hash) *, (timestamp AT TIME ZONE 'UTC')::DATE AS block_date
FROM node_blocks
