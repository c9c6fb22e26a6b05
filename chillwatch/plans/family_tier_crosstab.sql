-- How the rounded-value health rule and the raw-value risk rule label the same readings.
SELECT CASE WHEN CASE WHEN isnan(temperature_c) THEN temperature_c ELSE CAST(ROUND(CAST(CAST(temperature_c AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) END > 12 OR CASE WHEN isnan(humidity_pct) THEN humidity_pct ELSE CAST(ROUND(CAST(CAST(humidity_pct AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) END > 85 THEN 'HIGH_RISK'
            WHEN CASE WHEN isnan(temperature_c) THEN temperature_c ELSE CAST(ROUND(CAST(CAST(temperature_c AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) END > 8 THEN 'MEDIUM_RISK' ELSE 'OPTIMAL' END AS container_health_status,
       CASE WHEN temperature_c > 12 OR humidity_pct > 90 THEN 'HIGH'
            WHEN temperature_c > 10 OR humidity_pct > 85 THEN 'MEDIUM' ELSE 'LOW' END AS environmental_risk,
       count(*) AS readings
FROM raw_readings GROUP BY 1, 2
