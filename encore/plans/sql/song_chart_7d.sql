-- Top 30 songs of 2024-04-23..2024-04-30 by 10*B^2, ranked densely after the cut.
WITH dim AS (
  SELECT source_id AS nbr, coalesce(name, other_name) AS name,
    CASE WHEN json_valid(singer_info) AND json_type(singer_info) = 'ARRAY' AND json_array_length(singer_info) >= 1
         THEN json_extract_string(singer_info, '$[0].name') ELSE '' END AS singer1,
    CASE WHEN json_valid(singer_info) AND json_type(singer_info) = 'ARRAY' AND json_array_length(singer_info) >= 2
         THEN json_extract_string(singer_info, '$[1].name') ELSE '' END AS singer2
  FROM song_docs WHERE source_id IS NOT NULL AND source_id <> ''
), p AS (
  SELECT songid, songname, CAST(try_strptime(datetimes, '%Y-%m-%d %H:%M:%S') AS DATE) AS day
  FROM plays WHERE songid IS NOT NULL
), daily AS (
  SELECT songid, songname FROM p WHERE day = DATE '2024-04-30' GROUP BY 1, 2
), per_day AS (
  SELECT songid, day, count(*) AS n FROM p WHERE day BETWEEN DATE '2024-04-23' AND DATE '2024-04-30' GROUP BY 1, 2
), h AS (
  SELECT songid, sum(n) AS p7, max(n) AS k7 FROM per_day GROUP BY 1
), f AS (
  SELECT dim.nbr, dim.name, dim.singer1, dim.singer2, h.p7, h.k7
  FROM dim LEFT JOIN daily ON dim.nbr = daily.songid LEFT JOIN h ON dim.nbr = h.songid
  WHERE h.p7 IS NOT NULL
), scored AS (
  SELECT nbr, name, singer1, singer2,
    10 * pow(0.8 * (0.63 * ln(p7 / 7.0 + 1) + 0.37 * ln(k7 + 1)) + 0.2 * ln(0 / 7.0 + 1), 2) AS idx
  FROM f
), top AS (
  SELECT * FROM scored
  ORDER BY round(idx, 6) DESC, nbr ASC NULLS LAST, name ASC NULLS LAST, singer1 ASC NULLS LAST, singer2 ASC NULLS LAST
  LIMIT 30
)
SELECT '20240430' AS dates, nbr, name, idx AS "index", singer1, singer2,
       CAST(dense_rank() OVER (ORDER BY round(idx, 6) DESC) AS INTEGER) AS rank
FROM top
