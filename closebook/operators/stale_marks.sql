-- Open positions marked at a carried-forward close.
SELECT h.tradeday, h.account, h.ticker, h.quantity, h.priced_day, h.mark,
       CAST(h.seq - c.seq AS INTEGER) AS stale_days
FROM holdings h JOIN cal c ON c.tradeday = h.priced_day
WHERE h.priced_day < h.tradeday
