-- Raw readings with the environmental risk tier from raw temperature and humidity.
SELECT *,
       CASE WHEN temperature_c > 12 OR humidity_pct > 90 THEN 'HIGH'
            WHEN temperature_c > 10 OR humidity_pct > 85 THEN 'MEDIUM'
            ELSE 'LOW' END AS environmental_risk
FROM raw_readings
