SELECT * FROM transaction_operations WHERE status = 'applied'
ORDER BY amount DESC NULLS LAST, COLUMNS(* EXCLUDE (amount)) NULLS FIRST LIMIT 1000
