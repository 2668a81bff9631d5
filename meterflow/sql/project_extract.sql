-- The fact in served column order.
SELECT {served} FROM fact
