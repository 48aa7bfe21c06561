WITH sung AS (
  SELECT DISTINCT uid, songid FROM plays
  WHERE uid IS NOT NULL AND songid IS NOT NULL
    AND CAST(try_strptime(datetimes, '%Y-%m-%d %H:%M:%S') AS DATE) BETWEEN DATE '2024-03-31' AND DATE '2024-04-30'
), together AS (
  SELECT a.songid, b.songid AS other_songid, count(*) AS users
  FROM sung a JOIN sung b ON a.uid = b.uid AND a.songid <> b.songid GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY songid ORDER BY users DESC, other_songid) AS rank FROM together
)
SELECT songid, CAST(rank AS INT) AS rank, other_songid, users FROM ranked WHERE rank <= 10
