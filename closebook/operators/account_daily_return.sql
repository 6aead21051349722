-- Daily return with the booked flow counted at the start of the day.
SELECT tradeday, account, nav, prev_nav, flow, ret FROM returns
