-- Revenue share (联营) for the revenue-share package or investment rate under 100, else sold (卖断).
SELECT mid, prdct_type,
  CASE WHEN pkg_nm = '联营版' THEN '联营' WHEN inv_rate < 100 THEN '联营' ELSE '卖断' END AS BUS_MODE
FROM mac_admin
