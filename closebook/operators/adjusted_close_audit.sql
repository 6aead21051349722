-- Closes times the factors of all later days.
SELECT ticker, tradeday, close, close * later AS adj_close, adj AS vendor_adj,
       adj / nullif(close * later, 0) - 1 AS deviation
FROM (SELECT *, coalesce(product(CASE WHEN factor > 0 AND factor < 'inf' THEN factor ELSE 1 END) OVER (
                  PARTITION BY ticker ORDER BY tradeday DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS later
      FROM (SELECT *, (1 - s * coalesce(d, 0) / nullif(last_value(close IGNORE NULLS) OVER (
                        PARTITION BY ticker ORDER BY tradeday ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / s AS factor
            FROM (SELECT ticker, tradeday, max(close) AS close, max(adj) AS adj, coalesce(max(split), 1) AS s,
                         max(dividend) AS d
                  FROM prices GROUP BY ticker, tradeday) x) y) z
WHERE close IS NOT NULL
