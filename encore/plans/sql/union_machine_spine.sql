-- Distinct (machine, product type) over both systems; device rows are type 2.
SELECT mid AS MID, 2 AS PRDCT_TYPE FROM mac_devices
UNION
SELECT mid, prdct_type FROM mac_admin
