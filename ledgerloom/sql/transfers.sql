-- uses: transactions
SELECT * FROM transactions WHERE status = 'applied' AND amount > 0 AND source <> destination
