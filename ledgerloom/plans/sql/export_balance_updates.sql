-- uses: fetched_updates
SELECT * EXCLUDE (block_date) FROM fetched_updates
