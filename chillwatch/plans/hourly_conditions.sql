-- Hourly temperature, humidity and vibration profile of each container.
SELECT container_id, date_trunc('hour', event_timestamp) AS hour, count(*) AS readings,
       CASE WHEN bool_or(isnan(temperature_c)) THEN CAST('NaN' AS DOUBLE) ELSE CAST(sum(TRY_CAST(temperature_c AS DECIMAL(38, 12))) AS DOUBLE) / count(temperature_c) END AS avg_temp_c, max(temperature_c) AS max_temp_c,
       CASE WHEN bool_or(isnan(humidity_pct)) THEN CAST('NaN' AS DOUBLE) ELSE CAST(sum(TRY_CAST(humidity_pct AS DECIMAL(38, 12))) AS DOUBLE) / count(humidity_pct) END AS avg_humidity_pct, max(vibration_g) AS max_vibration_g
FROM raw_readings WHERE container_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1, 2
