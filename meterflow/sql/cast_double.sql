-- The exchange rate and unit prices typed as doubles.
SELECT BCToUSDExchangeRate, UnitPrice, UnitPriceUSD, UnitPrice_Scaled, UnitPrice_ScaledUSD FROM fact
