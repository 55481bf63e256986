-- Change events flattened into before_*, after_*, operation and timestamp_ms.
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
SELECT CAST(json_extract_string(before, '$.customerId') AS BIGINT) AS before_customerId,
       json_extract_string(before, '$.customerFName') AS before_customerFName,
       json_extract_string(before, '$.customerLName') AS before_customerLName,
       json_extract_string(before, '$.customerEmail') AS before_customerEmail,
       json_extract_string(before, '$.customerPassword') AS before_customerPassword,
       json_extract_string(before, '$.customerStreet') AS before_customerStreet,
       json_extract_string(before, '$.customerCity') AS before_customerCity,
       json_extract_string(before, '$.customerState') AS before_customerState,
       CAST(json_extract_string(before, '$.customerZipcode') AS BIGINT) AS before_customerZipcode,
       CAST(json_extract_string(after, '$.customerId') AS BIGINT) AS after_customerId,
       json_extract_string(after, '$.customerFName') AS after_customerFName,
       json_extract_string(after, '$.customerLName') AS after_customerLName,
       json_extract_string(after, '$.customerEmail') AS after_customerEmail,
       json_extract_string(after, '$.customerPassword') AS after_customerPassword,
       json_extract_string(after, '$.customerStreet') AS after_customerStreet,
       json_extract_string(after, '$.customerCity') AS after_customerCity,
       json_extract_string(after, '$.customerState') AS after_customerState,
       CAST(json_extract_string(after, '$.customerZipcode') AS BIGINT) AS after_customerZipcode,
       op AS operation, ts_ms AS timestamp_ms
FROM ev
