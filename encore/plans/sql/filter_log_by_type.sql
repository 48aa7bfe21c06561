-- Song-play lines and their payload (field 3, NULL when the line has only 3 fields).
SELECT log_file, line_no, string_split(line, '&')[4] AS payload
FROM client_logs
WHERE len(string_split(line, '&')) >= 3 AND string_split(line, '&')[3] = 'MINIK_CLIENT_SONG_PLAY_OPERATE_REQ'
