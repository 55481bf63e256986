-- Mean watch duration per exact title over the typed views.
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
SELECT title, avg(CAST(duration AS DOUBLE)) AS avg_watch_duration
FROM typed
GROUP BY title
