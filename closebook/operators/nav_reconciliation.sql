-- NAV change against booked flows plus P&L.
SELECT r.tradeday, r.account, r.nav, coalesce(p.pnl, 0.0) AS pnl,
       r.prev_nav + r.flow + coalesce(p.pnl, 0.0) AS expected,
       r.nav - (r.prev_nav + r.flow + coalesce(p.pnl, 0.0)) AS diff
FROM returns r
LEFT JOIN (SELECT tradeday, account, sum(pnl) AS pnl FROM pnl GROUP BY tradeday, account) p
  ON p.account = r.account AND p.tradeday = r.tradeday
