WITH dict_entries AS (
  SELECT f[5] AS appid, f[2] AS appname, line_no
  FROM (SELECT string_split_regex(line, '[ \t\n\x0B\f\r]') AS f, line_no FROM app_dict_lines)
  WHERE len(f) >= 5
),
app_dict AS (SELECT appid, arg_max(appname, line_no) AS appname FROM dict_entries GROUP BY appid)
SELECT appid, appname FROM app_dict
