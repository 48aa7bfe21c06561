-- Channel and gender codes of every sign-up row as readable labels.
SELECT uid,
  CASE channel WHEN 'wechat' THEN '微信' WHEN 'alipay' THEN '支付宝' WHEN 'qq' THEN 'QQ' WHEN 'app' THEN 'APP' ELSE '未知' END AS reg_chnl,
  CASE gdr WHEN '1' THEN '男' WHEN '2' THEN '女' ELSE '不明' END AS gdr
FROM user_signups
