-- Each ticker's mark on every trading day from its first close: the last close
-- carried forward and adjusted by the splits since.
SELECT ticker, tradeday, priced_day, mark FROM marks WHERE priced_day IS NOT NULL
