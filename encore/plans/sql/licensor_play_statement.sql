WITH messages AS (
    SELECT msg_offset, coalesce(msg_key, value->'after'->>'source_id', value->'before'->>'source_id') AS song,
           value->>'op' AS op, value->'after'->>'authorized_company' AS company,
           make_timestamp(CAST(value->'source'->>'ts_ms' AS BIGINT) * 1000) AS ts
    FROM (SELECT msg_offset, msg_key, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS value FROM song_changes)
    WHERE json_type(value) = 'OBJECT'
), versions AS (
    SELECT song, op, company, ts AS valid_from, msg_offset,
           lead(ts) OVER feed AS valid_to, lead(msg_offset) OVER feed IS NOT NULL AS ended
    FROM messages WHERE song IS NOT NULL WINDOW feed AS (PARTITION BY song ORDER BY msg_offset)
), played AS (
    SELECT row_number() OVER () AS n, songid, try_strptime(datetimes, '%Y-%m-%d %H:%M:%S') AS moment FROM (SELECT DISTINCT * FROM plays)
), matched AS (
    SELECT p.n, p.songid, p.moment, v.msg_offset,
           CASE WHEN v.msg_offset IS NULL THEN NULL
                WHEN json_valid(v.company) AND json_type(CASE WHEN json_valid(v.company) THEN v.company END) = 'OBJECT' THEN v.company->>'name'
                ELSE '乐心曲库' END AS licensor
    FROM played p LEFT JOIN versions v
      ON v.song = p.songid AND v.op <> 'd' AND v.valid_from <= p.moment AND (p.moment < v.valid_to OR NOT v.ended)
    WHERE p.moment IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p.n ORDER BY v.msg_offset DESC NULLS LAST) = 1
)
SELECT strftime(moment, '%Y-%m') AS month, licensor, count(*) AS plays, count(DISTINCT songid) AS songs,
       count(*) FILTER (WHERE msg_offset IS NULL) AS unlisted
FROM matched GROUP BY 1, 2
