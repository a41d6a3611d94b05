-- uses: snapshot_balances
SELECT address, date, balance FROM snapshot_balances
