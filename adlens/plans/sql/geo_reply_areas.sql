SELECT geohash, fetched_at, CASE WHEN coalesce((json_type((CASE WHEN json_valid(body) THEN body END)) = 'OBJECT' AND json_type((CASE WHEN json_valid(body) THEN body END), '$.status') IS NOT NULL AND json_type((CASE WHEN json_valid(body) THEN body END), '$.status') <> 'NULL' AND json_extract_string((CASE WHEN json_valid(body) THEN body END), '$.status') <> '0' AND coalesce(TRY_CAST(json_extract_string((CASE WHEN json_valid(body) THEN body END), '$.status') AS DOUBLE) <> 0, true) AND json_type((CASE WHEN json_valid(body) THEN body END), '$.regeocode.addressComponent.businessAreas') = 'ARRAY'), false) THEN list_transform(list_filter(json_extract((CASE WHEN json_valid(body) THEN body END), '$.regeocode.addressComponent.businessAreas[*]'), lambda x: json_type(x) = 'OBJECT' AND coalesce(json_type(x, '$.name') = 'VARCHAR', false)), lambda x: json_extract_string(x, '$.name')) ELSE CAST([] AS VARCHAR[]) END AS areas FROM geo_responses
