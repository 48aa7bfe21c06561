WITH seen AS (
    SELECT uid, CAST(try_strptime(datetimes, '%Y-%m-%d %H:%M:%S') AS DATE) AS day FROM plays
    UNION
    SELECT uid, CAST(try_strptime(login_tm, '%Y-%m-%d %H:%M:%S') AS DATE) FROM user_logins
), known AS (SELECT * FROM seen WHERE uid IS NOT NULL AND day IS NOT NULL),
days AS (SELECT DISTINCT day FROM known)
SELECT d.day,
       count(DISTINCT k.uid) FILTER (WHERE k.day = d.day) AS active_1,
       count(DISTINCT k.uid) FILTER (WHERE k.day >= d.day - 7) AS active_7,
       count(DISTINCT k.uid) AS active_30
FROM days d JOIN known k ON k.day BETWEEN d.day - 30 AND d.day GROUP BY d.day
