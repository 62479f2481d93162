SELECT sessionid, t.tag AS tag FROM (SELECT sessionid, unnest([{'tag': 'CN' || CAST(coalesce(adplatformproviderid, 0) AS VARCHAR), 'weight': CAST(1 AS BIGINT)}]) AS t FROM ad_log)
