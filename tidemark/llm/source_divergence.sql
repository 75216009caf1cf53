-- Pairs of sources and the words of each source, by brute force over all words.
WITH docs AS (
  SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS words
  FROM documents
), lang_terms AS (
  SELECT lang, term FROM (SELECT lang, unnest(list_distinct(words)) AS term FROM docs) GROUP BY ALL HAVING count(*) >= 10
), uses AS (
  SELECT lang, source, term, count(*)::HUGEINT AS times
  FROM (SELECT lang, source, unnest(words) AS term FROM docs) JOIN lang_terms USING (lang, term) GROUP BY ALL
), cells AS (
  SELECT lang, source, term, coalesce(times, 0) AS times
  FROM (SELECT DISTINCT lang, source FROM docs) JOIN lang_terms USING (lang) LEFT JOIN uses USING (lang, source, term)
), shares AS (
  SELECT *, 1 + (1000000000 * (times + 2)) // (sum(times) OVER (PARTITION BY lang, source)
                                              + 2 * count(*) OVER (PARTITION BY lang, source)) AS p
  FROM cells
), lang_uses AS (
  SELECT lang, term, sum(times) AS times FROM cells GROUP BY ALL
), lang_shares AS (
  SELECT lang, term, 1 + (1000000000 * (times + 2)) // (sum(times) OVER (PARTITION BY lang)
                                                       + 2 * count(*) OVER (PARTITION BY lang)) AS q
  FROM lang_uses
), pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
         coalesce(sum(((x.p - y.p) * (x.p - y.p)) // (x.p + y.p)), 0) AS value
  FROM (SELECT DISTINCT lang, source FROM docs) a
  JOIN (SELECT DISTINCT lang, source FROM docs) b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  WHERE x.term IS NULL OR y.term IS NOT NULL
  GROUP BY ALL
), terms AS (
  SELECT lang, source, 'term' AS part, term AS item, ((p - q) * (p - q)) // (p + q) AS value
  FROM shares JOIN lang_shares USING (lang, term) WHERE times > 0 AND p > q
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS rank
  FROM (SELECT * FROM pairs UNION ALL SELECT * FROM terms)
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank
FROM ranked WHERE part = 'pair' OR rank <= 10
