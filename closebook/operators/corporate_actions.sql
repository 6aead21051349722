-- Distinct splits (not 1) and dividends (not 0) of the resolved prices.
SELECT DISTINCT ticker, tradeday, split, dividend FROM prices
WHERE (split IS NOT NULL AND split <> 1) OR (dividend IS NOT NULL AND dividend <> 0)
