-- Valid trades dated off the trading calendar: moved or waiting.
SELECT tradeday, account, ticker, action, price, quantity,
       CASE WHEN booked_day IS NULL THEN 'waiting' ELSE 'moved' END AS status, booked_day
FROM (SELECT v.*, (SELECT min(c.tradeday) FROM cal c WHERE c.tradeday > v.tradeday) AS booked_day
      FROM valid v
      WHERE NOT EXISTS (SELECT 1 FROM cal c WHERE c.tradeday = v.tradeday)) o
