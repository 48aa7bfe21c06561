-- Per song id: the largest single-day play count in D-7..D and D-30..D (D = 2024-04-30).
WITH d AS (
  SELECT songid, CAST(try_strptime(datetimes, '%Y-%m-%d %H:%M:%S') AS DATE) AS day, count(*) AS n
  FROM plays WHERE songid IS NOT NULL GROUP BY 1, 2
)
SELECT songid AS NBR,
  max(n) FILTER (WHERE day >= DATE '2024-04-23') AS MAX_7_DAYCOUNT,
  max(n) AS MAX_30_DAYCOUNT
FROM d WHERE day BETWEEN DATE '2024-03-31' AND DATE '2024-04-30'
GROUP BY songid
