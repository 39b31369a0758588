-- Rows per logged run and the bump and door counters on the run's last row where each is present.
WITH distinct_rows AS (
    SELECT DISTINCT ON (run_id, seq) * FROM telemetry
)
SELECT run_id, count(*) AS rows,
       arg_max(bumps, seq) FILTER (WHERE bumps IS NOT NULL) AS final_bumps,
       arg_max(doors, seq) FILTER (WHERE doors IS NOT NULL) AS final_doors
FROM distinct_rows GROUP BY run_id
