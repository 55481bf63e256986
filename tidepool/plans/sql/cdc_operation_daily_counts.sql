-- Change events per UTC day of change time and operation.
WITH msgs AS (
  SELECT "partition", "offset", any_value(key) AS key, any_value(value) AS value
  FROM cdc_log GROUP BY ALL
), ev AS (
  SELECT "offset",
         CAST(json_extract(decode(key), '$.customerId') AS BIGINT) AS ck,
         json_extract_string(decode(value), '$.payload.op') AS op,
         CAST(json_extract(decode(value), '$.payload.ts_ms') AS BIGINT) AS ts_ms,
         json_extract(decode(value), '$.payload.before') AS before,
         json_extract(decode(value), '$.payload.after') AS after
  FROM msgs WHERE value IS NOT NULL
)
SELECT DATE '1970-01-01' + CAST(ts_ms // 86400000 AS INTEGER) AS day, op AS operation,
       CAST(count(*) AS BIGINT) AS events
FROM ev GROUP BY ALL
