SELECT sessionid, t.tag AS tag FROM (SELECT sessionid, unnest([{'tag': CASE WHEN networkmannername = 'WIFI' THEN 'WIFI D00020001' WHEN networkmannername = '4G' THEN '4G D00020002' WHEN networkmannername = '3G' THEN '3G D00020003' WHEN networkmannername = '2G' THEN '2G D00020004' ELSE '_   D00020005' END, 'weight': CAST(1 AS BIGINT)}]) AS t FROM ad_log)
