-- uses: loaded_updates
SELECT * EXCLUDE (folder_date) FROM loaded_updates
WHERE NOT EXISTS (FROM checked_lines WHERE table_name = 'balance_updates' AND reason IS NOT NULL)
