WITH timed AS (
    SELECT *, try_strptime(datetimes, '%Y-%m-%d %H:%M:%S') AS played_at FROM plays WHERE mid IS NOT NULL
),
recent AS (SELECT * FROM timed WHERE CAST(played_at AS DATE) BETWEEN DATE '2024-03-31' AND DATE '2024-04-30'),
usage AS (
    SELECT mid, count(*) AS plays, count(DISTINCT uid) AS users, count(DISTINCT songid) AS songs,
           count(DISTINCT CAST(played_at AS DATE)) AS active_days
    FROM recent GROUP BY mid
),
lasts AS (
    SELECT mid, strftime(max(played_at) FILTER (WHERE CAST(played_at AS DATE) <= DATE '2024-04-30'), '%Y-%m-%d %H:%M:%S') AS last_play
    FROM timed GROUP BY mid
),
registered AS (SELECT mid FROM mac_devices UNION SELECT mid FROM mac_admin),
kiosks AS (SELECT mid FROM registered UNION SELECT mid FROM timed)
SELECT k.mid, r.mid IS NOT NULL AS registered, coalesce(u.plays, 0) AS plays, coalesce(u.users, 0) AS users,
       coalesce(u.songs, 0) AS songs, coalesce(u.active_days, 0) AS active_days, l.last_play,
       CASE WHEN o.mid IS NULL THEN NULL WHEN length(o.sale_tm) = 14 THEN o.sale_tm
            WHEN length(o.sale_tm) = 8 THEN o.sale_tm || '000000' ELSE '19700101000000' END AS sale_tm
FROM kiosks k LEFT JOIN registered r USING (mid) LEFT JOIN usage u USING (mid)
LEFT JOIN lasts l USING (mid) LEFT JOIN mac_locations o USING (mid)
