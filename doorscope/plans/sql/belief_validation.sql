-- Brier scores of each robot's rows by tables learned from all other robots' rows, row by row.
WITH distinct_rows AS (
    SELECT DISTINCT ON (run_id, seq) * FROM telemetry
),
kept AS (
    SELECT * FROM distinct_rows
    WHERE ir IS NOT NULL AND NOT isnan(ir) AND ir >= 0
      AND bumps IS NOT NULL AND doors IS NOT NULL
      AND distance IS NOT NULL AND NOT isnan(distance)
),
diffed AS (
    SELECT run_id, seq, distance, ir,
           coalesce(doors - lag(doors) OVER w > 0, false) AS door,
           greatest(coalesce(bumps - lag(bumps) OVER w, 0), 0) AS bump_inc
    FROM kept
    WINDOW w AS (PARTITION BY run_id ORDER BY seq)
),
features AS (
    SELECT run_id, door, door::INT AS y,
           CASE WHEN bump_inc = 0 THEN '0' WHEN bump_inc = 1 THEN '1'
                WHEN bump_inc = 2 THEN '2' ELSE 'More than 2' END AS bump_cat,
           CASE WHEN ir < 500 THEN 'Low' WHEN ir <= 1500 THEN 'Medium' ELSE 'High' END AS ir_cat,
           CASE WHEN distance < 500 THEN 'Very Close (0-500)'
                WHEN distance <= 1500 THEN 'Close (500-1500)'
                WHEN distance <= 3000 THEN 'Moderate (1500-3000)'
                ELSE 'Far (>3000)' END AS wall_cat
    FROM diffed
),
devices AS (
    SELECT DISTINCT run_id, device_id FROM runs
),
scored AS (
    SELECT device_id, f.* FROM features f JOIN devices USING (run_id)
),
domain AS (
    SELECT d.door, b.bump_cat, i.ir_cat, w.wall_cat
    FROM (VALUES (false), (true)) d(door),
         (VALUES ('0'), ('1'), ('2'), ('More than 2')) b(bump_cat),
         (VALUES ('Low'), ('Medium'), ('High')) i(ir_cat),
         (VALUES ('Very Close (0-500)'), ('Close (500-1500)'), ('Moderate (1500-3000)'), ('Far (>3000)')) w(wall_cat)
),
robots AS (
    SELECT DISTINCT device_id FROM scored
),
counts AS (
    SELECT device_id, door, bump_cat, ir_cat, wall_cat, count(*) AS n FROM scored GROUP BY ALL
),
joint AS (
    SELECT r.device_id, c.door, c.bump_cat, c.ir_cat, c.wall_cat, coalesce(sum(o.n), 0) AS n
    FROM robots r CROSS JOIN domain c
    LEFT JOIN counts o ON o.device_id <> r.device_id AND o.door = c.door AND o.bump_cat = c.bump_cat
        AND o.ir_cat = c.ir_cat AND o.wall_cat = c.wall_cat
    GROUP BY ALL
),
priors AS (
    SELECT device_id, sum(n) FILTER (door) / nullif(sum(n), 0) AS prior FROM joint GROUP BY device_id
),
bumps AS (
    SELECT device_id, door, bump_cat, (sum(n) + 1) / (sum(sum(n)) OVER (PARTITION BY device_id, door) + 4) AS p_bumps
    FROM joint GROUP BY device_id, door, bump_cat
),
walls AS (
    SELECT device_id, door, ir_cat, wall_cat, (sum(n) + 1) / (sum(sum(n)) OVER (PARTITION BY device_id, door, ir_cat) + 4) AS p_wall
    FROM joint GROUP BY device_id, door, ir_cat, wall_cat
),
rates AS (
    SELECT device_id, bump_cat, wall_cat, coalesce(sum(n) FILTER (door) / nullif(sum(n), 0), 0.1) AS rate
    FROM joint GROUP BY device_id, bump_cat, wall_cat
),
terms AS (
    SELECT device_id, door, bump_cat, ir_cat, wall_cat, CASE WHEN door THEN prior ELSE 1 - prior END * p_bumps AS given, p_wall
    FROM priors JOIN bumps USING (device_id) JOIN walls USING (device_id, door)
),
beliefs AS (
    SELECT device_id, bump_cat, ir_cat, wall_cat, sum(given * p_wall) FILTER (door) / sum(given * p_wall) AS p_door,
           sum(given * p_wall) / sum(given) AS belief
    FROM terms GROUP BY ALL
),
wall_squares AS (
    SELECT device_id, bump_cat, ir_cat, sum(belief ^ 2) AS squares FROM beliefs GROUP BY ALL
)
SELECT device_id, estimator, count(*) AS rows, sum(y)::BIGINT AS onsets,
       avg(CASE WHEN prior IS NULL THEN NULL
                WHEN estimator = 'prior' THEN (prior - y) ^ 2
                WHEN estimator = 'door_table' THEN (rate - y) ^ 2
                WHEN estimator = 'belief' THEN (p_door - y) ^ 2
                ELSE squares - 2 * belief + 1 END) AS brier
FROM scored JOIN priors USING (device_id) JOIN rates USING (device_id, bump_cat, wall_cat)
JOIN beliefs USING (device_id, bump_cat, ir_cat, wall_cat) JOIN wall_squares USING (device_id, bump_cat, ir_cat)
CROSS JOIN (VALUES ('prior'), ('door_table'), ('belief'), ('wall')) e(estimator)
GROUP BY device_id, estimator
