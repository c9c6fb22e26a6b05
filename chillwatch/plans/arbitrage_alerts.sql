-- High-risk readings with a positive rounded margin, with the alert message.
WITH clean AS (
SELECT upper(container_id) AS container_id, commodity, origin, destination,
       CASE WHEN isnan(temperature_c) THEN temperature_c ELSE CAST(ROUND(CAST(CAST(temperature_c AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) END AS temperature_c,
       CASE WHEN isnan(humidity_pct) THEN humidity_pct ELSE CAST(ROUND(CAST(CAST(humidity_pct AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) END AS humidity_pct,
       CASE WHEN isnan(vibration_g) THEN vibration_g ELSE CAST(ROUND(CAST(CAST(vibration_g AS VARCHAR) AS DECIMAL(38, 12)), 3) AS DOUBLE) END AS vibration_g,
       event_timestamp AS telemetry_at, ingested_at
FROM raw_readings
),
risk AS (
SELECT container_id, commodity, origin, destination, temperature_c, humidity_pct, vibration_g, telemetry_at,
       CAST(CASE WHEN temperature_c > 12 OR humidity_pct > 85 THEN 0.18
                 WHEN temperature_c > 8 THEN 0.08 ELSE 0.02 END AS DECIMAL(3, 2)) AS hourly_spoilage_rate,
       CASE WHEN temperature_c > 12 OR humidity_pct > 85 THEN 'HIGH_RISK'
            WHEN temperature_c > 8 THEN 'MEDIUM_RISK' ELSE 'OPTIMAL' END AS container_health_status
FROM clean
),
prices AS (
SELECT * FROM (VALUES ('Avocado', 4.50, 3.80), ('Mango', 3.20, 2.70), ('Banana', 1.80, 1.40),
                             ('Tomato', 2.10, 1.60)) AS t(commodity, primary_price_usd, secondary_price_usd)
),
arb AS (
SELECT r.container_id, r.commodity, r.origin, r.destination, r.telemetry_at, r.container_health_status,
       CAST(p.primary_price_usd AS DECIMAL(10, 2)) AS primary_price_usd,
       CAST(p.secondary_price_usd AS DECIMAL(10, 2)) AS secondary_price_usd,
       CAST(ROUND(p.primary_price_usd * (1 - r.hourly_spoilage_rate), 2) AS DECIMAL(10, 2)) AS expected_primary_payout_usd,
       CAST(ROUND(p.secondary_price_usd - p.primary_price_usd * (1 - r.hourly_spoilage_rate), 2) AS DECIMAL(10, 2)) AS arbitrage_margin_usd,
       CASE WHEN p.secondary_price_usd - p.primary_price_usd * (1 - r.hourly_spoilage_rate) > 0
            THEN 'RECOMMEND_REROUTE' ELSE 'MAINTAIN_ROUTE' END AS decision_action
FROM risk r JOIN prices p ON r.commodity = p.commodity
)
SELECT container_id, commodity, telemetry_at, arbitrage_margin_usd,
       '[ARBITRAGE ALERT] Container ' || coalesce(container_id, 'None')
       || ' is degrading! Rerouting to secondary market secures financial gain of $'
       || CAST(arbitrage_margin_usd AS VARCHAR) || '/kg.' AS message
FROM arb WHERE container_health_status = 'HIGH_RISK' AND coalesce(arbitrage_margin_usd, 0) > 0
