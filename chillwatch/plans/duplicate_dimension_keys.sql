-- Price and route keys that occur more than once.
SELECT 'market_prices' AS table_name, commodity AS key_1, market AS key_2, count(*) AS key_rows,
       count(DISTINCT (commodity, market, price_per_kg, quality_premium)) AS distinct_rows
FROM market_prices GROUP BY commodity, market HAVING count(*) >= 2
UNION ALL
SELECT 'route_distances', origin, market, count(*),
       count(DISTINCT (origin, market, distance_km, travel_time_hours))
FROM route_distances GROUP BY origin, market HAVING count(*) >= 2
