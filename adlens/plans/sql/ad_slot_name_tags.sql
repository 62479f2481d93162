SELECT sessionid, t.tag AS tag FROM (SELECT sessionid, unnest(CASE WHEN coalesce(regexp_matches(adspacetypename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN [{'tag': 'LN' || adspacetypename, 'weight': CAST(1 AS BIGINT)}] ELSE CAST([] AS STRUCT(tag VARCHAR, weight BIGINT)[]) END) AS t FROM ad_log)
