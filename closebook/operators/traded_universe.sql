-- Every non-NULL traded ticker plus the benchmarks, as a set.
SELECT ticker FROM trade_log WHERE ticker IS NOT NULL
UNION
SELECT ticker FROM (VALUES ('SPY'), ('URTH')) AS benchmarks(ticker)
