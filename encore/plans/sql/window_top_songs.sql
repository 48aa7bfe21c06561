-- Top 10 song names of every 5-minute window sliding by 1 minute (all events count).
WITH e AS (
  SELECT songname, epoch(try_strptime(datetimes, '%Y-%m-%d %H:%M:%S'))::BIGINT AS s
  FROM plays WHERE songname IS NOT NULL AND try_strptime(datetimes, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), w AS (
  SELECT songname, (s - s % 60 - 60 * k) AS ws FROM e, range(5) t(k)
), c AS (
  SELECT ws, songname, count(*) AS n FROM w GROUP BY 1, 2
), r AS (
  SELECT ws, songname, n, row_number() OVER (PARTITION BY ws ORDER BY n DESC, songname ASC) AS rk FROM c
)
SELECT ws * 1000 AS startTime, (ws + 300) * 1000 AS endTime, CAST(rk AS INTEGER) AS rank, songname, CAST(n AS INTEGER) AS clickTime
FROM r WHERE rk <= 10
