-- Distinct tradedays of the resolved prices, numbered from 1.
SELECT tradeday, seq FROM cal
