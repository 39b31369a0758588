-- Least-squares line distance = (ir - ir_a) / ir_b per robot.
WITH distinct_rows AS (
    SELECT DISTINCT ON (run_id, seq) * FROM telemetry
),
device_rows AS (
    SELECT device_id, ir, distance
    FROM distinct_rows JOIN (SELECT DISTINCT run_id, device_id FROM runs) USING (run_id)
    WHERE ir IS NOT NULL AND NOT isnan(ir) AND ir >= 0
      AND bumps IS NOT NULL AND doors IS NOT NULL
      AND distance IS NOT NULL AND NOT isnan(distance)
),
lines AS (
    SELECT device_id, count(*) AS rows, regr_slope(distance, ir) AS slope, regr_intercept(distance, ir) AS height,
           min(ir) < max(ir) AND min(distance) < max(distance) AS varied
    FROM device_rows GROUP BY device_id
)
SELECT device_id, rows, any_value(CASE WHEN varied THEN round(-height / slope, 2) + 0.0 END) AS ir_a,
       any_value(CASE WHEN varied THEN 1 / slope END) AS ir_b,
       CASE WHEN any_value(varied) THEN round(sqrt(avg((distance - slope * ir - height) ^ 2)), 2) END AS rmse
FROM lines JOIN device_rows USING (device_id)
GROUP BY device_id, rows
