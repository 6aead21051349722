-- Rows of the newest vintage of each (tradeday, ticker), ties and repeats kept.
SELECT tradeday, ticker, open, high, low, close, adj, volume, dividend, split
FROM (SELECT *, max(modified) OVER (PARTITION BY tradeday, ticker) AS newest
      FROM price_archive
      WHERE modified IS NOT NULL AND tradeday IS NOT NULL AND ticker IS NOT NULL) a
WHERE modified = newest
