-- Net stored amount per (tradeday, account); NULL when every amount is NULL.
SELECT tradeday, account, sum(amount) AS amount FROM cash_flows GROUP BY tradeday, account
