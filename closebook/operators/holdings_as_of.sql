-- Open positions on the last trading day on or before 2024-03-28.
SELECT tradeday, account, ticker, quantity, market_value, mark FROM holdings
WHERE tradeday = (SELECT max(tradeday) FROM cal WHERE tradeday <= DATE '2024-03-28')
