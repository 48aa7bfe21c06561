-- The after-image of every envelope that has one.
SELECT msg_offset, json_extract_string(value, '$.after.source_id') AS source_id,
       json_extract_string(value, '$.op') AS op, json_extract(value, '$.after')::VARCHAR AS after_json
FROM song_changes
WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.after') = 'OBJECT'
