-- Eight readable columns of the user dimension.
WITH l AS (SELECT DISTINCT uid FROM user_logins)
SELECT l.uid AS uid,
  CASE s.channel WHEN 'wechat' THEN '微信' WHEN 'alipay' THEN '支付宝' WHEN 'qq' THEN 'QQ' WHEN 'app' THEN 'APP' ELSE '未知' END AS reg_chnl,
  s.ref_id AS REF_UID,
  CASE s.gdr WHEN '1' THEN '男' WHEN '2' THEN '女' ELSE '不明' END AS gdr,
  s.birthday AS birthday, s.msisdn AS phone, substr(s.reg_tm, 1, 8) AS reg_dt, s.level AS user_level
FROM l LEFT JOIN user_signups s ON l.uid = s.uid
