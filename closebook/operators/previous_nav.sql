-- Each NAV row with the previous NAV row's total.
SELECT tradeday, account, nav, prev_nav FROM previous_nav
