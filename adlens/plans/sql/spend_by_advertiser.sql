SELECT CAST(coalesce(advertisersid, 0) AS INTEGER) AS advertisersid,
  CAST(count(*) FILTER (WHERE (coalesce(requestmode, 0) = 2 AND coalesce(iseffective, 0) = 1)) AS BIGINT) AS impressions,
  CAST(count(*) FILTER (WHERE (coalesce(requestmode, 0) = 3 AND coalesce(iseffective, 0) = 1)) AS BIGINT) AS clicks,
  CAST(count(*) FILTER (WHERE (coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1)) AS BIGINT) AS wins,
  coalesce(sum(CAST(coalesce(winprice, 0) AS DOUBLE)) FILTER (WHERE (coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1)), 0.0) / 1000.0 AS spend,
  coalesce(sum(CAST(coalesce(adpayment, 0) AS DOUBLE)) FILTER (WHERE (coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1)), 0.0) / 1000.0 AS cost
FROM ad_log GROUP BY 1
