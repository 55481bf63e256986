-- One validity interval per snapshot, create or update, up to the key's next change.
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
), nexted AS (
  SELECT *, lead(ts_ms) OVER (PARTITION BY ck ORDER BY "offset") AS valid_to_ms FROM ev
)
SELECT ck AS customerId, "offset",
       json_extract_string(after, '$.customerFName') AS customerFName,
       json_extract_string(after, '$.customerLName') AS customerLName,
       json_extract_string(after, '$.customerEmail') AS customerEmail,
       json_extract_string(after, '$.customerPassword') AS customerPassword,
       json_extract_string(after, '$.customerStreet') AS customerStreet,
       json_extract_string(after, '$.customerCity') AS customerCity,
       json_extract_string(after, '$.customerState') AS customerState,
       CAST(json_extract_string(after, '$.customerZipcode') AS BIGINT) AS customerZipcode,
       ts_ms AS valid_from_ms, valid_to_ms
FROM nexted
WHERE op IN ('r', 'c', 'u') AND after IS NOT NULL AND json_type(after) <> 'NULL'
