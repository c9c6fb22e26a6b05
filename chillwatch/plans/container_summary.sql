-- Per raw container id and commodity: last reading time and mean temperature and humidity.
-- Means are exact decimal sums divided by the count, so they do not depend on summation order.
SELECT container_id, commodity, max(event_timestamp) AS last_telemetry_at,
       CASE WHEN bool_or(isnan(temperature_c)) THEN CAST('NaN' AS DOUBLE) ELSE CAST(sum(TRY_CAST(temperature_c AS DECIMAL(38, 12))) AS DOUBLE) / count(temperature_c) END AS avg_temp_c,
       CASE WHEN bool_or(isnan(humidity_pct)) THEN CAST('NaN' AS DOUBLE) ELSE CAST(sum(TRY_CAST(humidity_pct AS DECIMAL(38, 12))) AS DOUBLE) / count(humidity_pct) END AS avg_humidity_pct
FROM raw_readings GROUP BY container_id, commodity
