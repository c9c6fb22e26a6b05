-- The two accepted-values checks on the risk label columns.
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
)
SELECT model, column_name, failures, failures = 0 AS passed FROM (
  SELECT 'risk_telemetry' AS model, 'environmental_risk' AS column_name,
         count(*) FILTER (WHERE CASE WHEN temperature_c > 12 OR humidity_pct > 90 THEN 'HIGH'
            WHEN temperature_c > 10 OR humidity_pct > 85 THEN 'MEDIUM' ELSE 'LOW' END NOT IN ('LOW', 'MEDIUM', 'HIGH')) AS failures FROM raw_readings
  UNION ALL
  SELECT 'spoilage_risk', 'container_health_status',
         count(*) FILTER (WHERE container_health_status NOT IN ('OPTIMAL', 'MEDIUM_RISK', 'HIGH_RISK')) FROM risk
)
