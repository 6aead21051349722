-- Daily return against the summed contributions.
SELECT r.tradeday, r.account, r.ret, coalesce(a.attr_sum, 0.0) AS attr_sum,
       r.ret - coalesce(a.attr_sum, 0.0) AS diff
FROM returns r
LEFT JOIN (SELECT tradeday, account, sum(attr) AS attr_sum FROM attr_booked
           GROUP BY tradeday, account) a
  ON a.account = r.account AND a.tradeday = r.tradeday
WHERE r.ret IS NOT NULL
