-- Containers ever at risk of spoiling before arrival.
WITH transit AS (
WITH s AS (
  SELECT container_id, commodity, origin, destination, temperature_c, humidity_pct, vibration_g,
         event_timestamp,
         CASE WHEN temperature_c > 12 OR humidity_pct > 90 THEN 'HIGH'
              WHEN temperature_c > 10 OR humidity_pct > 85 THEN 'MEDIUM'
              ELSE 'LOW' END AS environmental_risk
  FROM raw_readings
), j AS (
  SELECT s.*, p.market, p.price_per_kg, p.quality_premium, r.distance_km, r.travel_time_hours,
         CAST(CASE WHEN s.temperature_c > 15 OR s.humidity_pct > 95 THEN 8
                   WHEN s.temperature_c > 12 OR s.humidity_pct > 90 THEN 16
                   WHEN s.temperature_c > 10 OR s.humidity_pct > 85 THEN 24
                   ELSE 48 END AS INTEGER) AS time_to_spoilage_hours
  FROM s
  LEFT JOIN market_prices p ON s.commodity = p.commodity AND s.destination = p.market
  LEFT JOIN route_distances r ON s.origin = r.origin AND s.destination = r.market
)
SELECT *,
       CASE WHEN time_to_spoilage_hours <= travel_time_hours THEN 'AT RISK'
            WHEN environmental_risk = 'HIGH' THEN 'WARNING'
            ELSE 'SAFE' END AS container_status,
       CAST(ROUND(CASE WHEN time_to_spoilage_hours <= travel_time_hours AND quality_premium > 1
                       THEN price_per_kg * (quality_premium - 1) ELSE 0 END, 2) AS DECIMAL(12, 2))
         AS spoilage_arbitrage_value
FROM j

)
SELECT container_id, count(*) AS at_risk_readings, min(event_timestamp) AS first_at_risk_at,
       max(event_timestamp) AS last_at_risk_at, max(spoilage_arbitrage_value) AS max_arbitrage_value
FROM transit WHERE container_status = 'AT RISK' GROUP BY container_id
