SELECT sessionid, t.tag AS tag FROM (SELECT sessionid, unnest([{'tag': CASE client WHEN 1 THEN 'Android D00010001' WHEN 2 THEN 'IOS D00010002' WHEN 3 THEN 'WinPhone D00010003' ELSE '其 他 D00010004' END, 'weight': CAST(1 AS BIGINT)}]) AS t FROM ad_log)
