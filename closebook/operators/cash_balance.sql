-- Running cash per account from flows, trade settlements and dividends.
SELECT account, tradeday, flow, dividends, trade_cash, cash FROM cash_balance
