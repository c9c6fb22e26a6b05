-- The latest reading of each container, latest load time breaking ties.
SELECT container_id, event_timestamp, commodity, origin, destination, temperature_c, humidity_pct,
       vibration_g, ingested_at
FROM raw_readings WHERE container_id IS NOT NULL AND event_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY container_id ORDER BY event_timestamp DESC, ingested_at DESC) = 1
