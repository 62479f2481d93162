SELECT sessionid, t.tag AS tag FROM (SELECT sessionid, unnest([{'tag': 'ZP' || coalesce(provincename, 'null'), 'weight': CAST(1 AS BIGINT)}, {'tag': 'ZC' || coalesce(cityname, 'null'), 'weight': CAST(1 AS BIGINT)}]) AS t FROM ad_log)
