-- Plays dated 2024-04-23 .. 2024-04-30 (n = 7) by the strictly parsed datetimes.
SELECT id, songid, uid, order_id, datetimes
FROM plays
WHERE CAST(try_strptime(datetimes, '%Y-%m-%d %H:%M:%S') AS DATE) BETWEEN DATE '2024-04-23' AND DATE '2024-04-30'
