-- Timestamp, key, raw value and partition of every distinct product message.
SELECT any_value("timestamp") AS "timestamp", any_value(key) AS key, any_value(value) AS value, "partition"
FROM product_log
GROUP BY topic, "partition", "offset"
