WITH located AS (
  SELECT *, array_to_string(list_transform(range(6), lambda i: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + CAST((CAST(list_sum(list_transform(range(15), lambda b:
    (((CAST(floor((lon_ + 180.0) / 360.0 * 32768.0) AS BIGINT) >> b) & 1) << (2 * b + 1))
    + (((CAST(floor((lat_ + 90.0) / 180.0 * 32768.0) AS BIGINT) >> b) & 1) << (2 * b)))) AS BIGINT) >> (25 - 5 * i)) & 31 AS INTEGER), 1)), '') AS geohash FROM (SELECT *, coalesce(CASE WHEN regexp_matches(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END, 0.0) AS lon_, coalesce(CASE WHEN regexp_matches(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END, 0.0) AS lat_ FROM ad_log) WHERE (lon_ BETWEEN 73 AND 136 AND lat_ BETWEEN 3 AND 53)
),
cached AS (SELECT geohash, list_filter(string_split(areas, ','), lambda s: s <> '') AS areas FROM geo_areas)
SELECT l.sessionid, l.geohash, coalesce(c.areas, CAST([] AS VARCHAR[])) AS areas FROM located l LEFT JOIN cached c USING (geohash)
