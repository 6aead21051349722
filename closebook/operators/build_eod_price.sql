-- The eod_price table: newest vintages with the pinned corrections applied.
SELECT * FROM prices
