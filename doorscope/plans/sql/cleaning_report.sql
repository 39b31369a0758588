-- Rows of the de-duplicated telemetry log, those with unusable IR (null, NaN or
-- negative), those with usable IR but missing bumps, doors or distance, and the rest.
WITH distinct_rows AS (
    SELECT DISTINCT ON (run_id, seq) * FROM telemetry
),
flags AS (
    SELECT ir IS NULL OR isnan(ir) OR ir < 0 AS invalid,
           bumps IS NULL OR doors IS NULL OR distance IS NULL OR isnan(distance) AS incomplete
    FROM distinct_rows
)
SELECT count(*) AS rows,
       count(*) FILTER (WHERE invalid) AS invalid_ir,
       count(*) FILTER (WHERE NOT invalid AND incomplete) AS missing,
       count(*) FILTER (WHERE NOT invalid AND NOT incomplete) AS kept
FROM flags
