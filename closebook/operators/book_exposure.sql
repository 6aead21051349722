-- Firm-wide holders, long and short shares and market value per ticker and day.
SELECT tradeday, ticker, count(*) AS n_accounts,
       coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0.0) AS long_quantity,
       coalesce(sum(quantity) FILTER (WHERE quantity < 0), 0.0) AS short_quantity,
       sum(market_value) AS market_value
FROM holdings GROUP BY tradeday, ticker
