-- Readings loaded more than once.
SELECT container_id, commodity, origin, destination, temperature_c, humidity_pct, vibration_g, event_timestamp,
       count(*) AS copies, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM raw_readings GROUP BY ALL HAVING count(*) >= 2
