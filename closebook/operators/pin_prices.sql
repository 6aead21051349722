-- Newest vintages, with each pinned ticker's history through through_day
-- replaced by every archive row of its pinned load-time window.
SELECT * FROM prices
