-- Total NAV per account and trading day.
SELECT tradeday, account, nav FROM account_nav
