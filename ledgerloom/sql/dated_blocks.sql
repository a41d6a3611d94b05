SELECT *, (timestamp AT TIME ZONE 'UTC')::DATE AS date FROM blocks
