-- Location rows routed to known, repair or dropped.
SELECT mid,
  CASE WHEN prvc IS NOT NULL AND cty IS NOT NULL AND prvc <> 'null' AND cty <> 'null' THEN 'known'
       WHEN prvc = 'null' AND cty = 'null' THEN 'repair' ELSE 'dropped' END AS route
FROM mac_locations
