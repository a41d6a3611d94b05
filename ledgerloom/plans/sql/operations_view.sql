-- uses: all_operations
SELECT * EXCLUDE (date) FROM all_operations
