-- Net signed quantity and cost per account, ticker and booking day.
SELECT tradeday, account, ticker, net_quantity, net_cost, n_trades FROM net
