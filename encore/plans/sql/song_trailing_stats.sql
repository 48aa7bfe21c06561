-- Per song id: 7- and 30-day plays, distinct users and orders ending 2024-04-30 (NULL when unplayed).
WITH p AS (
  SELECT songid, uid, order_id, CAST(try_strptime(datetimes, '%Y-%m-%d %H:%M:%S') AS DATE) AS day
  FROM plays WHERE songid IS NOT NULL
), h AS (
  SELECT * FROM p WHERE day BETWEEN DATE '2024-03-31' AND DATE '2024-04-30'
)
SELECT songid AS NBR,
  CASE WHEN count(*) FILTER (WHERE day >= DATE '2024-04-23') > 0 THEN 0 END AS RCT_7_SUPP_CNT,
  nullif(count(*) FILTER (WHERE day >= DATE '2024-04-23'), 0) AS RCT_7_OrderTimes,
  CASE WHEN count(*) FILTER (WHERE day >= DATE '2024-04-23') > 0 THEN count(DISTINCT uid) FILTER (WHERE day >= DATE '2024-04-23') END AS RCT_7_UID_CNT,
  CASE WHEN count(*) FILTER (WHERE day >= DATE '2024-04-23') > 0 THEN count(DISTINCT order_id) FILTER (WHERE day >= DATE '2024-04-23') END AS RCT_7_ORDR_CNT,
  0 AS RCT_30_SUPP_CNT,
  count(*) AS RCT_30_OrderTimes,
  count(DISTINCT uid) AS RCT_30_UID_CNT,
  count(DISTINCT order_id) AS RCT_30_ORDR_CNT
FROM h GROUP BY songid
