SELECT sessionid, t.tag AS tag FROM (SELECT sessionid, unnest(CASE WHEN len(list_filter(string_split(coalesce(keywords, ''), '|'), lambda w: length(w) BETWEEN 3 AND 8)) > 0 THEN list_transform(list_filter(string_split(coalesce(keywords, ''), '|'), lambda w: length(w) BETWEEN 3 AND 8), lambda w: {'tag': 'K' || w, 'weight': CAST(1 AS BIGINT)}) ELSE [{'tag': 'K没有关键字', 'weight': CAST(1 AS BIGINT)}] END) AS t FROM ad_log)
