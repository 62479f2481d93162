SELECT sessionid,
  CAST(count(*) FILTER (WHERE coalesce(requestmode, 0) = 1) AS BIGINT) AS requests,
  CAST(count(*) FILTER (WHERE (coalesce(requestmode, 0) = 2 AND coalesce(iseffective, 0) = 1)) AS BIGINT) AS impressions,
  CAST(count(*) FILTER (WHERE (coalesce(requestmode, 0) = 3 AND coalesce(iseffective, 0) = 1)) AS BIGINT) AS clicks,
  CAST(count(*) FILTER (WHERE (coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1)) AS BIGINT) AS wins,
  CAST(count(*) AS BIGINT) AS rows
FROM ad_log GROUP BY sessionid
