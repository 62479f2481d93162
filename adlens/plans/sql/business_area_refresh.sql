WITH located AS (
  SELECT *, array_to_string(list_transform(range(6), lambda i: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + CAST((CAST(list_sum(list_transform(range(15), lambda b:
    (((CAST(floor((lon_ + 180.0) / 360.0 * 32768.0) AS BIGINT) >> b) & 1) << (2 * b + 1))
    + (((CAST(floor((lat_ + 90.0) / 180.0 * 32768.0) AS BIGINT) >> b) & 1) << (2 * b)))) AS BIGINT) >> (25 - 5 * i)) & 31 AS INTEGER), 1)), '') AS geohash FROM (SELECT *, coalesce(CASE WHEN regexp_matches(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END, 0.0) AS lon_, coalesce(CASE WHEN regexp_matches(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END, 0.0) AS lat_ FROM ad_log) WHERE (lon_ BETWEEN 73 AND 136 AND lat_ BETWEEN 3 AND 53)
),
cached AS (SELECT geohash, list_filter(string_split(areas, ','), lambda s: s <> '') AS areas FROM geo_areas),
parsed AS (SELECT geohash, fetched_at, CASE WHEN coalesce((json_type((CASE WHEN json_valid(body) THEN body END)) = 'OBJECT' AND json_type((CASE WHEN json_valid(body) THEN body END), '$.status') IS NOT NULL AND json_type((CASE WHEN json_valid(body) THEN body END), '$.status') <> 'NULL' AND json_extract_string((CASE WHEN json_valid(body) THEN body END), '$.status') <> '0' AND coalesce(TRY_CAST(json_extract_string((CASE WHEN json_valid(body) THEN body END), '$.status') AS DOUBLE) <> 0, true) AND json_type((CASE WHEN json_valid(body) THEN body END), '$.regeocode.addressComponent.businessAreas') = 'ARRAY'), false) THEN list_transform(list_filter(json_extract((CASE WHEN json_valid(body) THEN body END), '$.regeocode.addressComponent.businessAreas[*]'), lambda x: json_type(x) = 'OBJECT' AND coalesce(json_type(x, '$.name') = 'VARCHAR', false)), lambda x: json_extract_string(x, '$.name')) ELSE CAST([] AS VARCHAR[]) END AS areas FROM geo_responses),
best AS (
  SELECT geohash, areas FROM (
    SELECT geohash, areas, row_number() OVER (PARTITION BY geohash ORDER BY fetched_at DESC, areas ASC) AS rn
    FROM parsed WHERE len(areas) > 0) WHERE rn = 1
),
refreshed AS (
  SELECT geohash, areas FROM cached
  UNION ALL
  SELECT b.geohash, b.areas FROM best b
  WHERE b.geohash IN (SELECT geohash FROM located) AND b.geohash NOT IN (SELECT geohash FROM cached)
)
SELECT geohash, areas FROM refreshed
