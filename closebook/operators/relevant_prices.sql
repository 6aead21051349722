-- Whole price history of every ticker ever held, plus the benchmarks.
SELECT * FROM prices
WHERE ticker IN (SELECT ticker FROM holdings) OR ticker IN ('SPY', 'URTH')
