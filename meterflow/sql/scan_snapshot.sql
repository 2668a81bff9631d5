-- The saved fact read back equals the typed fact.
SELECT * FROM fact
