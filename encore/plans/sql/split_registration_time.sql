-- Registration stamp split into date (characters 1-8) and time (9-14).
SELECT uid, channel, substr(reg_tm, 1, 8) AS REG_DT, substr(reg_tm, 9, 6) AS REG_TM FROM user_signups
