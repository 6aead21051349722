-- Accounts with any cash-flow row.
SELECT DISTINCT account FROM cash_flows WHERE account IS NOT NULL
