SELECT sessionid, t.tag AS tag FROM (SELECT sessionid, unnest([{'tag': CASE WHEN ispname = '移动' THEN '移 动 D00030001' WHEN ispname = '联通' THEN '联 通 D00030002' WHEN ispname = '电信' THEN '电 信 D00030003' ELSE '_ D00030004' END, 'weight': CAST(1 AS BIGINT)}]) AS t FROM ad_log)
