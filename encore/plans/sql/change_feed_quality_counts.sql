-- Messages in, after-images out, and the rest.
WITH m AS (
  SELECT CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
              AND json_type(value, '$.after') = 'OBJECT' THEN 1 ELSE 0 END AS out
  FROM song_changes
)
SELECT count(*) AS in_records, sum(out) AS out_records, count(*) - sum(out) AS null_json FROM m
