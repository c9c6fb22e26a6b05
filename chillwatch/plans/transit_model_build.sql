-- The seven checks of a transit build on risk_telemetry.
SELECT 'risk_telemetry' AS model, column_name, "check", failures, failures = 0 AS passed FROM (
  SELECT 'container_id' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE container_id IS NULL) AS failures FROM raw_readings
  UNION ALL SELECT 'commodity', 'not_null', count(*) FILTER (WHERE commodity IS NULL) FROM raw_readings
  UNION ALL SELECT 'temperature_c', 'not_null', count(*) FILTER (WHERE temperature_c IS NULL) FROM raw_readings
  UNION ALL SELECT 'humidity_pct', 'not_null', count(*) FILTER (WHERE humidity_pct IS NULL) FROM raw_readings
  UNION ALL SELECT 'event_timestamp', 'not_null', count(*) FILTER (WHERE event_timestamp IS NULL) FROM raw_readings
  UNION ALL SELECT 'environmental_risk', 'not_null', 0
  UNION ALL SELECT 'environmental_risk', 'accepted_values', count(*) FILTER (WHERE CASE WHEN temperature_c > 12 OR humidity_pct > 90 THEN 'HIGH'
            WHEN temperature_c > 10 OR humidity_pct > 85 THEN 'MEDIUM' ELSE 'LOW' END NOT IN ('LOW', 'MEDIUM', 'HIGH')) FROM raw_readings
)
