SELECT DATE '2018-06-30' + n::INT AS date
FROM range(DATE '2018-10-31' - DATE '2018-06-30' + 1) AS days(n)
