-- Every usage record typed, repeats kept.
SELECT * FROM fact
