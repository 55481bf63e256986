-- One row per field an update changed, with old and new text.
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
), pairs AS (
  SELECT ck, "offset", ts_ms, 'customerFName' AS field, json_extract_string(before, '$.customerFName') AS old_value, json_extract_string(after, '$.customerFName') AS new_value FROM ev WHERE op = 'u'
  UNION ALL SELECT ck, "offset", ts_ms, 'customerLName' AS field, json_extract_string(before, '$.customerLName') AS old_value, json_extract_string(after, '$.customerLName') AS new_value FROM ev WHERE op = 'u'
  UNION ALL SELECT ck, "offset", ts_ms, 'customerEmail' AS field, json_extract_string(before, '$.customerEmail') AS old_value, json_extract_string(after, '$.customerEmail') AS new_value FROM ev WHERE op = 'u'
  UNION ALL SELECT ck, "offset", ts_ms, 'customerPassword' AS field, json_extract_string(before, '$.customerPassword') AS old_value, json_extract_string(after, '$.customerPassword') AS new_value FROM ev WHERE op = 'u'
  UNION ALL SELECT ck, "offset", ts_ms, 'customerStreet' AS field, json_extract_string(before, '$.customerStreet') AS old_value, json_extract_string(after, '$.customerStreet') AS new_value FROM ev WHERE op = 'u'
  UNION ALL SELECT ck, "offset", ts_ms, 'customerCity' AS field, json_extract_string(before, '$.customerCity') AS old_value, json_extract_string(after, '$.customerCity') AS new_value FROM ev WHERE op = 'u'
  UNION ALL SELECT ck, "offset", ts_ms, 'customerState' AS field, json_extract_string(before, '$.customerState') AS old_value, json_extract_string(after, '$.customerState') AS new_value FROM ev WHERE op = 'u'
  UNION ALL SELECT ck, "offset", ts_ms, 'customerZipcode' AS field, json_extract_string(before, '$.customerZipcode') AS old_value, json_extract_string(after, '$.customerZipcode') AS new_value FROM ev WHERE op = 'u'
)
SELECT ck AS customerId, "offset", ts_ms AS changed_at_ms, field, old_value, new_value
FROM pairs WHERE old_value IS DISTINCT FROM new_value
