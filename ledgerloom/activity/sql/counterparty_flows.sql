-- uses: transfers
SELECT least(source, destination) AS address_a, greatest(source, destination) AS address_b,
       sum(if(source < destination, amount, 0))::BIGINT AS a_to_b,
       sum(if(source > destination, amount, 0))::BIGINT AS b_to_a, a_to_b - b_to_a AS net_to_b,
       count(*) AS transfer_count, min(level) AS first_level, max(level) AS last_level
FROM transfers GROUP BY address_a, address_b
