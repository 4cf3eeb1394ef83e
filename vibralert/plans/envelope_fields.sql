-- The five fields of every hub envelope line (DuckDB).
SELECT value,
       regexp_extract(value, 'offset=([^,]*),', 1)         AS "offset",
       regexp_extract(value, 'enqueuedTime=([^,]*),', 1)   AS enqueuedTime,
       CASE WHEN regexp_matches(regexp_extract(value, 'sequenceNumber=([^,]*),', 1), '^[+-]?[0-9]+$')
            THEN TRY_CAST(regexp_extract(value, 'sequenceNumber=([^,]*),', 1) AS BIGINT) END
                                                            AS sequenceNumber,
       regexp_extract(value, '(?s)content=(.*?\}),', 1)    AS content,
       regexp_extract(value, 'deviceId=([^,]*),', 1)       AS deviceId
FROM hub_envelopes
