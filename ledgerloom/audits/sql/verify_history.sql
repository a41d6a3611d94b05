-- uses: daily_checks
SELECT * FROM daily_checks WHERE ds <= (SELECT max(date) FROM dated_blocks)
