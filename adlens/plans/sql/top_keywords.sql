WITH k AS (SELECT t.tag AS tag FROM (SELECT unnest(CASE WHEN len(list_filter(string_split(coalesce(keywords, ''), '|'), lambda w: length(w) BETWEEN 3 AND 8)) > 0 THEN list_transform(list_filter(string_split(coalesce(keywords, ''), '|'), lambda w: length(w) BETWEEN 3 AND 8), lambda w: {'tag': 'K' || w, 'weight': CAST(1 AS BIGINT)}) ELSE [{'tag': 'K没有关键字', 'weight': CAST(1 AS BIGINT)}] END) AS t FROM ad_log)),
c AS (SELECT tag, CAST(count(*) AS BIGINT) AS occurrences FROM k WHERE tag <> 'K没有关键字' GROUP BY tag)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, tag) AS INTEGER) AS rank, tag, occurrences
FROM c ORDER BY occurrences DESC, tag LIMIT 100
