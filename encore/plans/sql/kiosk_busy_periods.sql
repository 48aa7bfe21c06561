WITH played AS (
    SELECT mid, uid, songid, try_strptime(datetimes, '%Y-%m-%d %H:%M:%S') AS moment FROM plays WHERE mid IS NOT NULL
), flagged AS (
    SELECT *, CASE WHEN moment - lag(moment) OVER kiosk <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM played WHERE moment IS NOT NULL WINDOW kiosk AS (PARTITION BY mid ORDER BY moment)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY mid ORDER BY moment ROWS UNBOUNDED PRECEDING) AS period FROM flagged
)
SELECT mid, min(moment) AS started, max(moment) AS ended, count(*) AS plays, count(DISTINCT uid) AS users, count(DISTINCT songid) AS songs
FROM numbered GROUP BY mid, period
