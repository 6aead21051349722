-- Summed contribution and P&L per account and ticker.
SELECT account, ticker, sum(attr) AS total_attr, sum(pnl) AS total_pnl, count(*) AS days,
       min(tradeday) AS first_day, max(tradeday) AS last_day
FROM attr_booked GROUP BY account, ticker
