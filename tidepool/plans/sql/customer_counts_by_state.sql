-- Present customers per exact state text.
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
), cur AS (
  SELECT CAST(json_extract_string(after, '$.customerId') AS BIGINT) AS customerId,
       json_extract_string(after, '$.customerFName') AS customerFName,
       json_extract_string(after, '$.customerLName') AS customerLName,
       json_extract_string(after, '$.customerEmail') AS customerEmail,
       json_extract_string(after, '$.customerPassword') AS customerPassword,
       json_extract_string(after, '$.customerStreet') AS customerStreet,
       json_extract_string(after, '$.customerCity') AS customerCity,
       json_extract_string(after, '$.customerState') AS customerState,
       CAST(json_extract_string(after, '$.customerZipcode') AS BIGINT) AS customerZipcode,
         op AS last_op, ts_ms AS last_ts_ms
  FROM ev
  QUALIFY row_number() OVER (PARTITION BY ck ORDER BY "offset" DESC) = 1
)
SELECT customerState, CAST(count(*) AS BIGINT) AS customers
FROM cur WHERE last_op IS DISTINCT FROM 'd' GROUP BY customerState
