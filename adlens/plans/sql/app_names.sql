WITH dict_entries AS (
  SELECT f[5] AS appid, f[2] AS appname, line_no
  FROM (SELECT string_split_regex(line, '[ \t\n\x0B\f\r]') AS f, line_no FROM app_dict_lines)
  WHERE len(f) >= 5
),
app_dict AS (SELECT appid, arg_max(appname, line_no) AS appname FROM dict_entries GROUP BY appid),
enriched AS (SELECT l.*, CASE WHEN coalesce(regexp_matches(l.appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN l.appname ELSE coalesce(d.appname, 'unknow') END AS app_name FROM ad_log l LEFT JOIN app_dict d ON l.appid = d.appid)
SELECT sessionid, appid, appname, app_name FROM enriched
