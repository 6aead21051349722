-- Runs of days on which NAV is below 25% of the long and 30% of the short market value.
SELECT account, min(tradeday) AS first_day, max(tradeday) AS last_day, count(*) AS n_days,
       max(shortfall) AS worst_shortfall, arg_max(shortfall, tradeday) AS last_shortfall,
       max(tradeday) = (SELECT max(tradeday) FROM cal) AS is_open
FROM (SELECT *, day - row_number() OVER (PARTITION BY account ORDER BY tradeday) AS run
      FROM (SELECT account, tradeday, row_number() OVER (PARTITION BY account ORDER BY tradeday) AS day,
                   0.25 * coalesce(sum(nav) FILTER (type = 'equity' AND nav > 0), 0)
                   - 0.3 * coalesce(sum(nav) FILTER (type = 'equity' AND nav < 0), 0) - sum(nav) AS shortfall
            FROM nav GROUP BY account, tradeday) d
      WHERE shortfall >= 0.01) c
GROUP BY account, run
