-- Rows whose usage date falls in January 2020.
SELECT {served} FROM fact WHERE UsageDatedt >= DATE '2020-01-01' AND UsageDatedt < DATE '2020-02-01'
