-- Day range, days present, calendar days missing and days without a close per ticker.
SELECT t.ticker, t.first_day, t.last_day, t.n_days,
       (SELECT count(*) FROM cal c WHERE c.tradeday BETWEEN t.first_day AND t.last_day) - t.n_days AS n_missing,
       t.n_null_close
FROM (SELECT ticker, min(tradeday) AS first_day, max(tradeday) AS last_day, count(*) AS n_days,
             count(*) FILTER (WHERE close IS NULL) AS n_null_close
      FROM days GROUP BY ticker) t
