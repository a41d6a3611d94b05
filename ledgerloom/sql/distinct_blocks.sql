-- uses: dated_blocks
SELECT DISTINCT * FROM dated_blocks
