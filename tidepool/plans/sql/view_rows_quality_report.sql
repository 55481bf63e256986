-- How the loader's cleaning rules classify duration and release_date values, zero counts included.
WITH classes AS (
  SELECT
    CASE WHEN duration IS NULL OR trim(duration) = '' THEN 'blank'
         WHEN regexp_full_match(trim(duration),
              '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))') THEN 'number'
         ELSE 'invalid' END AS d,
    CASE WHEN release_date IS NULL OR trim(release_date) = '' THEN 'blank'
         WHEN upper(trim(release_date)) = 'NOT AVAILABLE' THEN 'not_available'
         WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              AND try_strptime(release_date, '%Y-%m-%d') IS NOT NULL THEN 'date'
         ELSE 'invalid' END AS r
  FROM view_rows
), counts AS (
  SELECT 'duration' AS field, d AS outcome, count(*) AS n FROM classes GROUP BY d
  UNION ALL
  SELECT 'release_date' AS field, r AS outcome, count(*) AS n FROM classes GROUP BY r
), outcomes(field, outcome) AS (
  VALUES ('duration', 'number'), ('duration', 'blank'), ('duration', 'invalid'),
         ('release_date', 'date'), ('release_date', 'blank'), ('release_date', 'not_available'),
         ('release_date', 'invalid')
)
SELECT o.field, o.outcome, CAST(coalesce(c.n, 0) AS BIGINT) AS rows
FROM outcomes o LEFT JOIN counts c USING (field, outcome)
