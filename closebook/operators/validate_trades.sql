-- Trades that cannot be valued, with the first failing reason.
SELECT * FROM (
  SELECT tradeday, account, ticker, action, price, quantity,
         CASE WHEN action IS NULL
                   OR upper(regexp_replace(action, '^\s+|\s+$', '', 'g')) NOT IN ('BUY', 'SELL')
                THEN 'bad_action'
              WHEN price IS NULL THEN 'null_price'
              WHEN quantity IS NULL THEN 'null_quantity'
              WHEN quantity <= 0 THEN 'bad_quantity'
              WHEN price < 0 THEN 'bad_price' END AS reason
  FROM trade_log) t
WHERE reason IS NOT NULL
