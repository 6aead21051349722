-- Account-level daily P&L.
SELECT tradeday, account, sum(pnl) AS pnl, count(*) AS n_tickers FROM pnl GROUP BY tradeday, account
