-- The subscription-keyed copy holds exactly the typed fact.
SELECT * FROM fact
