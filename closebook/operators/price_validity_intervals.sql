-- Versions of each price; loads that repeat the values before them join their span.
WITH loads AS (
  SELECT ticker, tradeday, modified, max(close) AS close, max(dividend) AS dividend, max(split) AS split
  FROM price_archive WHERE modified IS NOT NULL GROUP BY ALL),
changes AS (
  SELECT *, row_number() OVER w = 1 OR (close, dividend, split) IS DISTINCT FROM
              (lag(close) OVER w, lag(dividend) OVER w, lag(split) OVER w) AS new
  FROM loads WINDOW w AS (PARTITION BY ticker, tradeday ORDER BY modified))
SELECT ticker, tradeday, close, dividend, split, modified AS valid_from,
       lead(modified) OVER (PARTITION BY ticker, tradeday ORDER BY modified) AS valid_to
FROM changes WHERE new
