SELECT sessionid, t.tag AS tag FROM (SELECT sessionid, unnest(CASE WHEN coalesce(adspacetype, 0) > 0 THEN [{'tag': 'LC' || CASE WHEN coalesce(adspacetype, 0) < 10 THEN '0' ELSE '' END || CAST(coalesce(adspacetype, 0) AS VARCHAR), 'weight': CAST(1 AS BIGINT)}] ELSE CAST([] AS STRUCT(tag VARCHAR, weight BIGINT)[]) END) AS t FROM ad_log)
