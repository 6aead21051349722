-- Distinct (code, n_contracts) pairs; a NULL count is a value of its own.
SELECT DISTINCT code, n_contracts FROM futures_roster
