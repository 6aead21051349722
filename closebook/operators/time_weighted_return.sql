-- Compounded daily returns per funded account.
SELECT account, coalesce(product(1 + ret) FILTER (WHERE ret IS NOT NULL), 1.0) - 1 AS twr,
       count(ret) AS n_days, min(tradeday) AS first_day, max(tradeday) AS last_day
FROM returns GROUP BY account
