WITH days AS (
    SELECT DISTINCT uid, CAST(try_strptime(login_tm, '%Y-%m-%d %H:%M:%S') AS DATE) AS day
    FROM user_logins WHERE try_strptime(login_tm, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
firsts AS (SELECT uid, min(day) AS first_day FROM days GROUP BY uid),
returns AS (SELECT f.uid, f.first_day, d.day - f.first_day AS after FROM firsts f JOIN days d USING (uid)),
ends AS (SELECT max(day) AS last_day FROM days)
SELECT first_day,
       count(DISTINCT uid) AS users,
       CASE WHEN first_day + 1 <= (SELECT last_day FROM ends) THEN count(*) FILTER (WHERE after = 1) END AS back_1,
       CASE WHEN first_day + 7 <= (SELECT last_day FROM ends) THEN count(*) FILTER (WHERE after = 7) END AS back_7,
       CASE WHEN first_day + 30 <= (SELECT last_day FROM ends) THEN count(*) FILTER (WHERE after = 30) END AS back_30
FROM returns GROUP BY first_day
