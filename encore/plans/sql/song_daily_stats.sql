-- Per (songid, songname) on 2024-04-30: plays, distinct users, distinct orders, support 0.
SELECT songid AS NBR, songname, 0 AS RCT_1_SUPP_CNT, count(*) AS RCT_1_OrderTimes,
       count(DISTINCT uid) AS RCT_1_UID_CNT, count(DISTINCT order_id) AS RCT_1_ORDR_CNT
FROM plays
WHERE songid IS NOT NULL
  AND CAST(try_strptime(datetimes, '%Y-%m-%d %H:%M:%S') AS DATE) = DATE '2024-04-30'
GROUP BY songid, songname
