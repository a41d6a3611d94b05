SELECT baker, count(*) AS block_count FROM blocks
GROUP BY ALL ORDER BY block_count DESC, baker NULLS LAST LIMIT 1000
