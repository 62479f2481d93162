WITH g AS (
  SELECT CAST(coalesce(adspacetype, 0) AS INTEGER) AS adspacetype,
  CAST(count(*) FILTER (WHERE coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) IN (1, 2, 3)) AS BIGINT) AS raw_requests,
  CAST(count(*) FILTER (WHERE coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) IN (2, 3)) AS BIGINT) AS valid_requests,
  CAST(count(*) FILTER (WHERE coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) = 3) AS BIGINT) AS ad_requests,
  CAST(count(*) FILTER (WHERE (coalesce(requestmode, 0) = 2 AND coalesce(iseffective, 0) = 1)) AS BIGINT) AS impressions,
  CAST(count(*) FILTER (WHERE (coalesce(requestmode, 0) = 3 AND coalesce(iseffective, 0) = 1)) AS BIGINT) AS clicks,
  CAST(count(*) FILTER (WHERE coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1) AS BIGINT) AS bids,
  CAST(count(*) FILTER (WHERE (coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1)) AS BIGINT) AS wins,
  coalesce(sum(CAST(coalesce(winprice, 0) AS DOUBLE)) FILTER (WHERE (coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1)), 0.0) / 1000.0 AS spend,
  coalesce(sum(CAST(coalesce(adpayment, 0) AS DOUBLE)) FILTER (WHERE (coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1)), 0.0) / 1000.0 AS cost
  FROM ad_log 
  GROUP BY ALL
)
SELECT adspacetype, raw_requests, valid_requests, ad_requests, impressions, clicks, bids, wins, spend, cost,
  CASE WHEN impressions <> 0 THEN CAST(clicks AS DOUBLE) / impressions END AS ctr, CASE WHEN bids <> 0 THEN CAST(wins AS DOUBLE) / bids END AS win_rate
FROM g
