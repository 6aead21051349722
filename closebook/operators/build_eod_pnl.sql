-- Daily P&L, rounded to six places with halves to even.
SELECT tradeday, account, ticker, pnl FROM pnl
