WITH p AS (SELECT CASE WHEN regexp_matches(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS lon, CASE WHEN regexp_matches(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS lat FROM ad_log)
SELECT CASE WHEN lon IS NULL OR lat IS NULL THEN 'unparsable'
            WHEN (lon BETWEEN 73 AND 136 AND lat BETWEEN 3 AND 53) THEN 'valid'
            WHEN (lat BETWEEN 73 AND 136 AND lon BETWEEN 3 AND 53) THEN 'transposed'
            ELSE 'out_of_range' END AS status,
  CAST(count(*) AS BIGINT) AS rows
FROM p GROUP BY 1
