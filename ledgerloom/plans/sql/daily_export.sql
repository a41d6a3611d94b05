-- uses: exported_files
SELECT table_name, block_date, row_count, min_level, max_level FROM exported_files
