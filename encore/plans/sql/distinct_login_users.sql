-- Distinct users who logged in at least once.
SELECT DISTINCT uid FROM user_logins
