-- Cumulative split factor per ticker on each of its resolved price days.
SELECT ticker, tradeday, split, factor FROM factors
