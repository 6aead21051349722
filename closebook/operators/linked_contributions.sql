-- Daily contributions times the account's growth since the start of the month.
SELECT a.account, date_trunc('month', a.tradeday)::DATE AS month, a.ticker,
       coalesce(sum(a.attr * g.growth), 0) AS contribution, sum(a.pnl) AS pnl
FROM attr_booked a
LEFT JOIN (SELECT account, tradeday, coalesce(product(1 + coalesce(ret, 0)) OVER (
                    PARTITION BY account, date_trunc('month', tradeday) ORDER BY tradeday
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS growth
           FROM returns) g ON g.account = a.account AND g.tradeday = a.tradeday
GROUP BY ALL
