-- Trips whose route or destination price is missing from the dimension tables.
WITH trips AS (
  SELECT origin, destination, commodity, count(*) AS readings
  FROM raw_readings GROUP BY origin, destination, commodity
)
SELECT t.origin, t.destination, t.commodity,
       EXISTS (SELECT 1 FROM route_distances r WHERE r.origin = t.origin AND r.market = t.destination) AS has_route,
       EXISTS (SELECT 1 FROM market_prices p WHERE p.commodity = t.commodity AND p.market = t.destination) AS has_price,
       t.readings
FROM trips t
WHERE NOT EXISTS (SELECT 1 FROM route_distances r WHERE r.origin = t.origin AND r.market = t.destination)
   OR NOT EXISTS (SELECT 1 FROM market_prices p WHERE p.commodity = t.commodity AND p.market = t.destination)
