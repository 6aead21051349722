-- Valid trades on the first trading day on or after their date.
SELECT tradeday, booked_day, account, ticker, side, price, quantity,
       signed_quantity, signed_quantity * price AS signed_cost
FROM booked WHERE booked_day IS NOT NULL
