-- NAV components of funded accounts: equity per open position, cash per day.
SELECT tradeday, account, type, ticker, nav FROM nav
