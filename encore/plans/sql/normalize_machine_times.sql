-- Activation time: 8 characters gain 000000, anything else is the 1970 sentinel.
SELECT mid, prdct_type, CASE WHEN length(actv_tm) = 8 THEN actv_tm || '000000' ELSE '19700101000000' END AS ACTV_TM
FROM mac_admin
