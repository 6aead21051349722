-- Distinct non-NULL index constituents, exactly as stored.
SELECT DISTINCT symbol FROM index_members WHERE symbol IS NOT NULL
