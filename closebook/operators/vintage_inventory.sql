-- Rows and day range per (ticker, modified); NULL load times form one group.
SELECT ticker, modified, count(*) AS n_rows, count(DISTINCT tradeday) AS n_days,
       min(tradeday) AS first_day, max(tradeday) AS last_day
FROM price_archive
GROUP BY ticker, modified
