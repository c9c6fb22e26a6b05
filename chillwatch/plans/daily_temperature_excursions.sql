-- Per container and day with an excursion above 10 C: readings above each temperature tier.
SELECT container_id, CAST(event_timestamp AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE temperature_c > 10) AS above_10c,
       count(*) FILTER (WHERE temperature_c > 12) AS above_12c,
       count(*) FILTER (WHERE temperature_c > 15) AS above_15c,
       min(temperature_c) AS min_temp_c, max(temperature_c) AS max_temp_c
FROM raw_readings WHERE container_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE temperature_c > 10) > 0
