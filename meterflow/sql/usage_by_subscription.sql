-- All rows of subscription 2000000000.
SELECT {served} FROM fact WHERE SubscriptionId = 2000000000
