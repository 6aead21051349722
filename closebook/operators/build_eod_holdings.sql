-- Split-adjusted shares of open positions.
SELECT tradeday, account, ticker, quantity FROM holdings
