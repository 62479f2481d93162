WITH dict_entries AS (
  SELECT f[5] AS appid, f[2] AS appname, line_no
  FROM (SELECT string_split_regex(line, '[ \t\n\x0B\f\r]') AS f, line_no FROM app_dict_lines)
  WHERE len(f) >= 5
),
app_dict AS (SELECT appid, arg_max(appname, line_no) AS appname FROM dict_entries GROUP BY appid),
enriched AS (SELECT l.*, CASE WHEN coalesce(regexp_matches(l.appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN l.appname ELSE coalesce(d.appname, 'unknow') END AS app_name FROM ad_log l LEFT JOIN app_dict d ON l.appid = d.appid),
located AS (
  SELECT *, array_to_string(list_transform(range(6), lambda i: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + CAST((CAST(list_sum(list_transform(range(15), lambda b:
    (((CAST(floor((lon_ + 180.0) / 360.0 * 32768.0) AS BIGINT) >> b) & 1) << (2 * b + 1))
    + (((CAST(floor((lat_ + 90.0) / 180.0 * 32768.0) AS BIGINT) >> b) & 1) << (2 * b)))) AS BIGINT) >> (25 - 5 * i)) & 31 AS INTEGER), 1)), '') AS geohash FROM (SELECT *, coalesce(CASE WHEN regexp_matches(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END, 0.0) AS lon_, coalesce(CASE WHEN regexp_matches(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END, 0.0) AS lat_ FROM enriched) WHERE (lon_ BETWEEN 73 AND 136 AND lat_ BETWEEN 3 AND 53)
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
),
rows_geo AS (
  SELECT e.*, CASE WHEN (coalesce(CASE WHEN regexp_matches(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END, 0.0) BETWEEN 73 AND 136 AND coalesce(CASE WHEN regexp_matches(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END, 0.0) BETWEEN 3 AND 53) THEN array_to_string(list_transform(range(6), lambda i: substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + CAST((CAST(list_sum(list_transform(range(15), lambda b:
    (((CAST(floor((coalesce(CASE WHEN regexp_matches(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END, 0.0) + 180.0) / 360.0 * 32768.0) AS BIGINT) >> b) & 1) << (2 * b + 1))
    + (((CAST(floor((coalesce(CASE WHEN regexp_matches(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END, 0.0) + 90.0) / 180.0 * 32768.0) AS BIGINT) >> b) & 1) << (2 * b)))) AS BIGINT) >> (25 - 5 * i)) & 31 AS INTEGER), 1)), '') END AS cell FROM enriched e
),
tagged AS (
  SELECT g.sessionid, g.provincename, coalesce(coalesce(CASE WHEN coalesce(regexp_matches(imei, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IM' || imei END, CASE WHEN coalesce(regexp_matches(mac, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MC' || mac END, CASE WHEN coalesce(regexp_matches(idfa, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ID' || idfa END, CASE WHEN coalesce(regexp_matches(openudid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'OD' || openudid END, CASE WHEN coalesce(regexp_matches(androidid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'AN' || androidid END, CASE WHEN coalesce(regexp_matches(imeimd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IM' || imeimd5 END, CASE WHEN coalesce(regexp_matches(macmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MC' || macmd5 END, CASE WHEN coalesce(regexp_matches(idfamd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ID' || idfamd5 END, CASE WHEN coalesce(regexp_matches(openudidmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'OD' || openudidmd5 END, CASE WHEN coalesce(regexp_matches(androididmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'AN' || androididmd5 END, CASE WHEN coalesce(regexp_matches(imeisha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IM' || imeisha1 END, CASE WHEN coalesce(regexp_matches(macsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MC' || macsha1 END, CASE WHEN coalesce(regexp_matches(idfasha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ID' || idfasha1 END, CASE WHEN coalesce(regexp_matches(openudidsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'OD' || openudidsha1 END, CASE WHEN coalesce(regexp_matches(androididsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'AN' || androididsha1 END), '其他') AS user_key,
    list_concat(CASE WHEN coalesce(adspacetype, 0) > 0 THEN [{'tag': 'LC' || CASE WHEN coalesce(adspacetype, 0) < 10 THEN '0' ELSE '' END || CAST(coalesce(adspacetype, 0) AS VARCHAR), 'weight': CAST(1 AS BIGINT)}] ELSE CAST([] AS STRUCT(tag VARCHAR, weight BIGINT)[]) END, CASE WHEN coalesce(regexp_matches(adspacetypename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN [{'tag': 'LN' || adspacetypename, 'weight': CAST(1 AS BIGINT)}] ELSE CAST([] AS STRUCT(tag VARCHAR, weight BIGINT)[]) END, [{'tag': 'CN' || CAST(coalesce(adplatformproviderid, 0) AS VARCHAR), 'weight': CAST(1 AS BIGINT)}], [{'tag': 'APP' || app_name, 'weight': CAST(1 AS BIGINT)}], [{'tag': CASE client WHEN 1 THEN 'Android D00010001' WHEN 2 THEN 'IOS D00010002' WHEN 3 THEN 'WinPhone D00010003' ELSE '其 他 D00010004' END, 'weight': CAST(1 AS BIGINT)}], [{'tag': CASE WHEN networkmannername = 'WIFI' THEN 'WIFI D00020001' WHEN networkmannername = '4G' THEN '4G D00020002' WHEN networkmannername = '3G' THEN '3G D00020003' WHEN networkmannername = '2G' THEN '2G D00020004' ELSE '_   D00020005' END, 'weight': CAST(1 AS BIGINT)}], [{'tag': CASE WHEN ispname = '移动' THEN '移 动 D00030001' WHEN ispname = '联通' THEN '联 通 D00030002' WHEN ispname = '电信' THEN '电 信 D00030003' ELSE '_ D00030004' END, 'weight': CAST(1 AS BIGINT)}], CASE WHEN len(list_filter(string_split(coalesce(keywords, ''), '|'), lambda w: length(w) BETWEEN 3 AND 8)) > 0 THEN list_transform(list_filter(string_split(coalesce(keywords, ''), '|'), lambda w: length(w) BETWEEN 3 AND 8), lambda w: {'tag': 'K' || w, 'weight': CAST(1 AS BIGINT)}) ELSE [{'tag': 'K没有关键字', 'weight': CAST(1 AS BIGINT)}] END, [{'tag': 'ZP' || coalesce(provincename, 'null'), 'weight': CAST(1 AS BIGINT)}, {'tag': 'ZC' || coalesce(cityname, 'null'), 'weight': CAST(1 AS BIGINT)}], coalesce(list_transform(areas, lambda x: {'tag': x, 'weight': CAST(1 AS BIGINT)}), CAST([] AS STRUCT(tag VARCHAR, weight BIGINT)[]))) AS tags,
    g.requestmode, g.iseffective, list_filter([CASE WHEN coalesce(regexp_matches(imei, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IM' || imei END, CASE WHEN coalesce(regexp_matches(mac, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MC' || mac END, CASE WHEN coalesce(regexp_matches(idfa, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ID' || idfa END, CASE WHEN coalesce(regexp_matches(openudid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'OD' || openudid END, CASE WHEN coalesce(regexp_matches(androidid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'AN' || androidid END, CASE WHEN coalesce(regexp_matches(imeimd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IM' || imeimd5 END, CASE WHEN coalesce(regexp_matches(macmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MC' || macmd5 END, CASE WHEN coalesce(regexp_matches(idfamd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ID' || idfamd5 END, CASE WHEN coalesce(regexp_matches(openudidmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'OD' || openudidmd5 END, CASE WHEN coalesce(regexp_matches(androididmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'AN' || androididmd5 END, CASE WHEN coalesce(regexp_matches(imeisha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IM' || imeisha1 END, CASE WHEN coalesce(regexp_matches(macsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MC' || macsha1 END, CASE WHEN coalesce(regexp_matches(idfasha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ID' || idfasha1 END, CASE WHEN coalesce(regexp_matches(openudidsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'OD' || openudidsha1 END, CASE WHEN coalesce(regexp_matches(androididsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'AN' || androididsha1 END], lambda z: z IS NOT NULL) AS ids
  FROM (SELECT rg.*, r.areas FROM rows_geo rg LEFT JOIN refreshed r ON rg.cell = r.geohash) g
),
hits AS (SELECT sessionid, provincename, user_key, t.tag AS tag, t.weight AS weight FROM (SELECT sessionid, provincename, user_key, unnest(tags) AS t FROM tagged)),
w AS (SELECT user_key, tag, CAST(sum(weight) AS BIGINT) AS weight FROM hits GROUP BY user_key, tag)
SELECT user_key, CAST(sum(weight) AS BIGINT) AS matched_weight FROM w
WHERE tag IN ('Android D00010001', '4G D00020002') AND weight >= 1 AND user_key <> '其他'
GROUP BY user_key HAVING count(*) = 2
