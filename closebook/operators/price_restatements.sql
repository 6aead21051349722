-- Closes a later load time changed, against the previous load time of the same day.
WITH per_vintage AS (
  SELECT ticker, tradeday, modified, max(close) AS new_close
  FROM price_archive WHERE modified IS NOT NULL
  GROUP BY ticker, tradeday, modified),
ordered AS (
  SELECT ticker, tradeday,
         lag(modified) OVER (PARTITION BY ticker, tradeday ORDER BY modified) AS prev_modified,
         modified,
         lag(new_close) OVER (PARTITION BY ticker, tradeday ORDER BY modified) AS old_close,
         new_close
  FROM per_vintage)
SELECT * FROM ordered
WHERE prev_modified IS NOT NULL AND old_close IS DISTINCT FROM new_close
