-- The latest message per exact key bytes, tombstoned keys removed.
WITH msgs AS (
  SELECT "partition", "offset", any_value(key) AS key, any_value("timestamp") AS "timestamp", any_value(value) AS value
  FROM cdc_log GROUP BY ALL
), latest AS (
  SELECT * FROM msgs QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) = 1
)
SELECT decode(key) AS key, "partition", "offset", "timestamp", decode(value) AS value
FROM latest WHERE value IS NOT NULL
