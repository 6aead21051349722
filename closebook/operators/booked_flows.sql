-- Cash flows moved to their booking day and netted per account and day.
SELECT tradeday, account, amount, n_flows FROM booked_flows
