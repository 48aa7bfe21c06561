-- Every sign-up row in the common 17-column layout with per-channel defaults.
SELECT uid AS UID, reg_mid AS REG_MID,
  CASE channel WHEN 'wechat' THEN '1' WHEN 'alipay' THEN '2' WHEN 'qq' THEN '3' WHEN 'app' THEN '4' END AS REG_CHNL,
  ref_id AS REF_UID, gdr AS GDR, birthday AS BIRTHDAY, msisdn AS MSISDN, loc_id AS LOC_ID,
  CASE WHEN channel = 'app' THEN NULL ELSE log_mde END AS LOG_MDE,
  substr(reg_tm, 1, 8) AS REG_DT, substr(reg_tm, 9, 6) AS REG_TM, usr_exp AS USR_EXP,
  CASE WHEN channel = 'app' THEN 0 ELSE score END AS SCORE, level AS user_level,
  CASE WHEN channel = 'alipay' THEN coalesce(user_type, '2') ELSE '2' END AS USR_TYPE,
  CASE WHEN channel = 'alipay' THEN is_certified END AS IS_CERT,
  CASE WHEN channel = 'alipay' THEN is_student_certified END AS IS_STDNT
FROM user_signups
