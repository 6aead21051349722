-- One row per traded position and trading day from its first booking day.
SELECT account, ticker, tradeday FROM position_grid
