-- One threshold request body per distinct registry device id (DuckDB).
SELECT device_id, json_object('deviceid', device_id)::VARCHAR AS request_body
FROM (SELECT DISTINCT device_id FROM devices)
