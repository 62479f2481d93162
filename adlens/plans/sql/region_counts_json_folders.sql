SELECT nullif(provincename, '') AS provincename, nullif(cityname, '') AS cityname,
  CAST(count(*) AS BIGINT) AS counts
FROM ad_log GROUP BY 1, 2
