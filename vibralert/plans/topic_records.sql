-- Records of the readings topic with the payload as text (DuckDB).
SELECT "partition", "offset", decode(value) AS payload
FROM sensor_messages
WHERE topic = 'sensor_raw'
