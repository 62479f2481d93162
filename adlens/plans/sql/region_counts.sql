SELECT provincename, cityname, CAST(count(*) AS BIGINT) AS counts
FROM ad_log GROUP BY provincename, cityname
