-- Raw readings standardised: upper-case ids, rounded sensor values.
SELECT upper(container_id) AS container_id, commodity, origin, destination,
       CASE WHEN isnan(temperature_c) THEN temperature_c ELSE CAST(ROUND(CAST(CAST(temperature_c AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) END AS temperature_c,
       CASE WHEN isnan(humidity_pct) THEN humidity_pct ELSE CAST(ROUND(CAST(CAST(humidity_pct AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) END AS humidity_pct,
       CASE WHEN isnan(vibration_g) THEN vibration_g ELSE CAST(ROUND(CAST(CAST(vibration_g AS VARCHAR) AS DECIMAL(38, 12)), 3) AS DOUBLE) END AS vibration_g,
       event_timestamp AS telemetry_at, ingested_at
FROM raw_readings
