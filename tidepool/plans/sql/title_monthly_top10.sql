-- The ten most viewed titles per UTC calendar month, ties by title.
WITH typed AS (
  SELECT
    to_timestamp(epoch(make_timestamp(
      CAST(regexp_extract(datetime, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 1) AS BIGINT),
      CAST(regexp_extract(datetime, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 2) AS BIGINT),
      CAST(regexp_extract(datetime, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 3) AS BIGINT),
      CAST(regexp_extract(datetime, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 4) AS BIGINT),
      CAST(regexp_extract(datetime, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 5) AS BIGINT),
      CAST(regexp_extract(datetime, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 6) AS DOUBLE)))) AS datetime,
    CAST(CASE WHEN regexp_full_match(trim(duration), '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))')
              THEN CAST(trim(duration) AS DOUBLE) ELSE 0.0 END AS FLOAT) AS duration,
    title, genres, movie_id, user_id
  FROM view_rows
)
, counts AS (
  SELECT date_trunc('month', (DATE '1970-01-01' + CAST(epoch_ms(datetime) // 86400000 AS INTEGER))) AS month,
         title, count(*) AS views
  FROM typed GROUP BY ALL
), ranked AS (
  SELECT CAST(month AS DATE) AS month, title, views,
         row_number() OVER (PARTITION BY month ORDER BY views DESC, title COLLATE "binary") AS rank
  FROM counts
)
SELECT month, CAST(rank AS INTEGER) AS rank, title, CAST(views AS BIGINT) AS views
FROM ranked WHERE rank <= 10
