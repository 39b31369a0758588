-- P(bump category | door onset) with add-one smoothing over the four bump categories.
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
    SELECT run_id, seq, door,
           CASE WHEN bump_inc = 0 THEN '0' WHEN bump_inc = 1 THEN '1'
                WHEN bump_inc = 2 THEN '2' ELSE 'More than 2' END AS bump_cat,
           CASE WHEN ir < 500 THEN 'Low' WHEN ir <= 1500 THEN 'Medium' ELSE 'High' END AS ir_cat,
           CASE WHEN distance < 500 THEN 'Very Close (0-500)'
                WHEN distance <= 1500 THEN 'Close (500-1500)'
                WHEN distance <= 3000 THEN 'Moderate (1500-3000)'
                ELSE 'Far (>3000)' END AS wall_cat
    FROM diffed
),
cells AS (
    SELECT d.door, b.bump_cat, i.ir_cat, w.wall_cat
    FROM (VALUES (false), (true)) d(door),
         (VALUES ('0'), ('1'), ('2'), ('More than 2')) b(bump_cat),
         (VALUES ('Low'), ('Medium'), ('High')) i(ir_cat),
         (VALUES ('Very Close (0-500)'), ('Close (500-1500)'), ('Moderate (1500-3000)'), ('Far (>3000)')) w(wall_cat)
),
joint AS (
    SELECT c.door, c.bump_cat, c.ir_cat, c.wall_cat, count(f.run_id) AS n
    FROM cells c LEFT JOIN features f
      ON f.door = c.door AND f.bump_cat = c.bump_cat AND f.ir_cat = c.ir_cat AND f.wall_cat = c.wall_cat
    GROUP BY ALL
),
t AS (
    SELECT door, bump_cat, sum(n) AS count FROM joint GROUP BY door, bump_cat
)
SELECT door, bump_cat, sum(count) OVER (PARTITION BY door) AS n, count,
       (count + 1.0) / (sum(count) OVER (PARTITION BY door) + 4.0) AS p
FROM t
