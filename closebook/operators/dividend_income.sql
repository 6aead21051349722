-- Dividend cash on the shares carried into each payment day.
SELECT tradeday, account, ticker, prev_quantity * s + 0.0 AS shares, d AS dividend, dividend_cash
FROM ledger WHERE dividend_cash <> 0
