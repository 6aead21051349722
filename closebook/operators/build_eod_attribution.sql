-- Contribution of each P&L row to the account return, stored-date flows.
SELECT tradeday, account, ticker, attr FROM attr_stored
