SELECT sessionid, ispname, CASE WHEN ispname IN ('电信', '联通', '移动') THEN ispname ELSE '其他' END AS carrier FROM ad_log
