-- uses: daily_checks
SELECT *, CASE WHEN NOT passed THEN printf(
    CASE check_name
        WHEN 'blocks_count' THEN 'There are %d blocks up to %s, but their levels imply %s.'
        WHEN 'blocks_have_latest' THEN 'There are %d blocks on %s, but at least %s is needed.'
        ELSE 'There are %d operations up to %s, but blocks announce %s.'
    END, actual, ds::VARCHAR, coalesce(expected::VARCHAR, 'nothing')
) END AS message
FROM daily_checks WHERE ds = DATE '2018-10-31'
