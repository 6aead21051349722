-- Greatest non-NULL load time per (tradeday, ticker).
SELECT tradeday, ticker, max(modified) AS modified
FROM price_archive
WHERE modified IS NOT NULL
GROUP BY tradeday, ticker
