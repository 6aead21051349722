-- Open positions carried at cost: no close yet on or before the day.
SELECT tradeday, account, ticker, quantity, market_value FROM holdings WHERE mark IS NULL
