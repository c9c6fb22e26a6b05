-- Recommendations that call for action: reroute now or consider rerouting.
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

), options AS (
  SELECT c.container_id, c.commodity, c.origin, c.destination AS current_destination,
         r.market AS alternative_market, c.temperature_c, c.humidity_pct, c.container_status,
         r.distance_km, r.travel_time_hours, p.price_per_kg, p.quality_premium, c.event_timestamp
  FROM transit c
  JOIN route_distances r ON c.origin = r.origin
  LEFT JOIN market_prices p ON c.commodity = p.commodity AND r.market = p.market
  WHERE r.market <> c.destination
),
ranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (
      PARTITION BY container_id
      ORDER BY CASE WHEN container_status = 'AT RISK' THEN travel_time_hours ELSE distance_km END ASC NULLS LAST,
               event_timestamp DESC NULLS LAST, alternative_market ASC NULLS LAST,
               commodity ASC NULLS LAST, origin ASC NULLS LAST, current_destination ASC NULLS LAST,
               temperature_c ASC NULLS LAST, humidity_pct ASC NULLS LAST, container_status ASC NULLS LAST,
               distance_km ASC NULLS LAST, travel_time_hours ASC NULLS LAST,
               price_per_kg ASC NULLS LAST, quality_premium ASC NULLS LAST) AS INTEGER) AS route_rank
  FROM options
),
recs AS (
SELECT container_id, commodity, origin, current_destination, alternative_market, temperature_c,
       humidity_pct, container_status, distance_km, travel_time_hours, price_per_kg, quality_premium,
       CASE WHEN container_status = 'AT RISK' THEN 'REROUTE RECOMMENDED'
            WHEN container_status = 'WARNING' THEN 'CONSIDER REROUTE'
            ELSE 'NO ACTION' END AS reroute_recommendation
FROM ranked WHERE route_rank = 1
),
alerts AS (SELECT * FROM recs WHERE reroute_recommendation IN ('REROUTE RECOMMENDED', 'CONSIDER REROUTE'))
SELECT * FROM alerts
