-- The book step by step, from the input tables to the attribution of returns.
WITH prices AS (
  SELECT l.* FROM (
    SELECT tradeday, ticker, open, high, low, close, adj, volume, dividend, split
    FROM (SELECT *, max(modified) OVER (PARTITION BY tradeday, ticker) AS newest
          FROM price_archive
          WHERE modified IS NOT NULL AND tradeday IS NOT NULL AND ticker IS NOT NULL) a
    WHERE modified = newest) l
  WHERE NOT EXISTS (SELECT 1 FROM pin_rules p
                    WHERE p.ticker = l.ticker AND l.tradeday <= p.through_day)
  UNION ALL
  SELECT a.tradeday, a.ticker, a.open, a.high, a.low, a.close, a.adj, a.volume, a.dividend, a.split
  FROM price_archive a
  WHERE EXISTS (SELECT 1 FROM pin_rules p
                WHERE p.ticker = a.ticker AND a.modified BETWEEN p.modified_from AND p.modified_to)),
cal AS (
  SELECT tradeday, CAST(row_number() OVER (ORDER BY tradeday) AS INTEGER) AS seq
  FROM (SELECT DISTINCT tradeday FROM prices) d),
valid AS (
  SELECT *, upper(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS side
  FROM trade_log
  WHERE action IS NOT NULL
    AND upper(regexp_replace(action, '^\s+|\s+$', '', 'g')) IN ('BUY', 'SELL')
    AND price IS NOT NULL AND quantity IS NOT NULL AND quantity > 0 AND price >= 0),
booked AS (
  SELECT v.tradeday,
         (SELECT min(c.tradeday) FROM cal c WHERE c.tradeday >= v.tradeday) AS booked_day,
         v.account, v.ticker, v.side, v.price, v.quantity,
         CASE WHEN v.side = 'BUY' THEN v.quantity ELSE -v.quantity END AS signed_quantity
  FROM valid v),
net AS (
  SELECT booked_day AS tradeday, account, ticker, sum(signed_quantity) AS net_quantity,
         sum(signed_quantity * price) AS net_cost, count(*) AS n_trades
  FROM booked WHERE booked_day IS NOT NULL GROUP BY booked_day, account, ticker),
days AS (
  SELECT ticker, tradeday, min(coalesce(split, 1.0)) AS split,
         min(coalesce(dividend, 0.0)) AS dividend, max(close) AS close
  FROM prices GROUP BY ticker, tradeday),
factors AS (
  SELECT *, product(split) OVER (PARTITION BY ticker ORDER BY tradeday
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS factor
  FROM days),
ticker_grid AS (
  SELECT f.ticker, c.tradeday
  FROM (SELECT ticker, min(tradeday) AS first_day FROM days GROUP BY ticker) f
  JOIN cal c ON c.tradeday >= f.first_day),
marks AS (
  SELECT ticker, tradeday, split, dividend, priced_day, close_u * f_u / f_t AS mark
  FROM (SELECT g.ticker, g.tradeday, x.split, x.dividend,
               last_value(x.factor IGNORE NULLS) OVER w AS f_t,
               last_value(CASE WHEN x.close IS NOT NULL THEN g.tradeday END IGNORE NULLS) OVER w
                 AS priced_day,
               last_value(x.close IGNORE NULLS) OVER w AS close_u,
               last_value(CASE WHEN x.close IS NOT NULL THEN x.factor END IGNORE NULLS) OVER w AS f_u
        FROM ticker_grid g LEFT JOIN factors x ON x.ticker = g.ticker AND x.tradeday = g.tradeday
        WINDOW w AS (PARTITION BY g.ticker ORDER BY g.tradeday
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) m),
position_grid AS (
  SELECT p.account, p.ticker, c.tradeday, c.seq
  FROM (SELECT account, ticker, min(tradeday) AS first_day FROM net GROUP BY account, ticker) p
  JOIN cal c ON c.tradeday >= p.first_day),
ledger_in AS (
  SELECT g.account, g.ticker, g.tradeday, g.seq,
         coalesce(m.split, 1.0) AS s, coalesce(m.dividend, 0.0) AS d, m.mark, m.priced_day,
         coalesce(n.net_quantity, 0.0) AS q, coalesce(n.net_cost, 0.0) AS cost,
         coalesce(n.n_trades, 0) AS n_trades
  FROM position_grid g
  LEFT JOIN net n ON n.account = g.account AND n.ticker = g.ticker AND n.tradeday = g.tradeday
  LEFT JOIN marks m ON m.ticker = g.ticker AND m.tradeday = g.tradeday),
ledger_f AS (
  SELECT *, product(s) OVER (PARTITION BY account, ticker ORDER BY tradeday
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS frel
  FROM ledger_in),
ledger_q AS (
  SELECT *, frel * sum(q / frel) OVER wr AS q_raw, sum(cost) OVER wr AS cum_cost
  FROM ledger_f
  WINDOW wr AS (PARTITION BY account, ticker ORDER BY tradeday
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
ledger_mv AS (
  SELECT *, lag(quantity, 1, 0.0) OVER (PARTITION BY account, ticker ORDER BY tradeday)
              AS prev_quantity,
         CASE WHEN mark IS NOT NULL THEN quantity * mark ELSE cum_cost END + 0.0 AS market_value
  FROM (SELECT *, CASE WHEN abs(q_raw) < 1e-9 THEN 0.0 ELSE q_raw END + 0.0 AS quantity
        FROM ledger_q) z),
ledger AS (
  SELECT *, lag(market_value, 1, 0.0) OVER (PARTITION BY account, ticker ORDER BY tradeday)
              AS prev_market_value,
         prev_quantity * s * d + 0.0 AS dividend_cash
  FROM ledger_mv),
holdings AS (SELECT * FROM ledger WHERE abs(quantity) >= 1e-6),
pnl AS (
  SELECT tradeday, account, ticker,
         round_even(CASE WHEN abs(quantity) < 1e-6 THEN 0.0 ELSE market_value END
                    - CASE WHEN abs(prev_quantity) < 1e-6 THEN 0.0 ELSE prev_market_value END
                    - cost + dividend_cash, 6) + 0.0 AS pnl
  FROM ledger
  WHERE abs(prev_quantity) >= 1e-6 OR n_trades > 0),
funded AS (SELECT DISTINCT account FROM cash_flows),
moved_flows AS (
  SELECT f.account, f.amount,
         (SELECT min(c.tradeday) FROM cal c WHERE c.tradeday >= f.tradeday) AS booked_day
  FROM cash_flows f),
booked_flows AS (
  SELECT booked_day AS tradeday, account, coalesce(sum(amount), 0.0) AS amount, count(*) AS n_flows
  FROM moved_flows WHERE booked_day IS NOT NULL GROUP BY booked_day, account),
account_starts AS (
  SELECT account, min(tradeday) AS first_day
  FROM (SELECT account, tradeday FROM net UNION ALL SELECT account, tradeday FROM booked_flows) u
  GROUP BY account),
ledger_day AS (
  SELECT account, tradeday, sum(dividend_cash) AS dividends, sum(cost) AS cost
  FROM ledger GROUP BY account, tradeday),
cash_balance AS (
  SELECT account, tradeday, flow, dividends, trade_cash,
         sum(flow + dividends + trade_cash) OVER (PARTITION BY account ORDER BY tradeday
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           + 0.0 AS cash
  FROM (SELECT s.account, c.tradeday, coalesce(b.amount, 0.0) AS flow,
               coalesce(l.dividends, 0.0) AS dividends, -coalesce(l.cost, 0.0) + 0.0 AS trade_cash
        FROM account_starts s JOIN cal c ON c.tradeday >= s.first_day
        LEFT JOIN ledger_day l ON l.account = s.account AND l.tradeday = c.tradeday
        LEFT JOIN booked_flows b ON b.account = s.account AND b.tradeday = c.tradeday) x),
nav AS (
  SELECT tradeday, account, 'equity' AS type, ticker, market_value AS nav
  FROM holdings WHERE account IN (SELECT account FROM funded)
  UNION ALL
  SELECT tradeday, account, 'cash' AS type, CAST(NULL AS VARCHAR) AS ticker, cash AS nav
  FROM cash_balance WHERE account IN (SELECT account FROM funded)),
account_nav AS (SELECT tradeday, account, sum(nav) AS nav FROM nav GROUP BY tradeday, account),
previous_nav AS (
  SELECT tradeday, account, nav,
         lag(nav, 1, 0.0) OVER (PARTITION BY account ORDER BY tradeday) AS prev_nav
  FROM account_nav),
returns AS (
  SELECT p.tradeday, p.account, p.nav, p.prev_nav, coalesce(b.amount, 0.0) AS flow,
         p.nav / nullif(p.prev_nav + coalesce(b.amount, 0.0), 0) - 1 AS ret
  FROM previous_nav p
  LEFT JOIN booked_flows b ON b.account = p.account AND b.tradeday = p.tradeday),
stored_flows AS (
  SELECT tradeday, account, sum(amount) AS amount FROM cash_flows GROUP BY tradeday, account),
attr_stored AS (
  SELECT x.tradeday, x.account, x.ticker,
         x.pnl / nullif(v.prev_nav + coalesce(f.amount, 0.0), 0) AS attr, x.pnl
  FROM pnl x
  LEFT JOIN previous_nav v ON v.account = x.account AND v.tradeday = x.tradeday
  LEFT JOIN stored_flows f ON f.account = x.account AND f.tradeday = x.tradeday
  WHERE x.account IN (SELECT account FROM funded)),
attr_booked AS (
  SELECT x.tradeday, x.account, x.ticker,
         x.pnl / nullif(v.prev_nav + coalesce(b.amount, 0.0), 0) AS attr, x.pnl
  FROM pnl x
  LEFT JOIN previous_nav v ON v.account = x.account AND v.tradeday = x.tradeday
  LEFT JOIN booked_flows b ON b.account = x.account AND b.tradeday = x.tradeday
  WHERE x.account IN (SELECT account FROM funded))
