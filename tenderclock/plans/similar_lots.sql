-- Pairs of lot descriptions, as sets of words, with a Jaccard similarity of at least 0.75.
WITH worded AS (
  SELECT id, list_sort(list_distinct(regexp_extract_all(lower(subject), '[\p{L}\p{Nd}]+'))) AS words FROM lots),
sets AS (SELECT words, len(words) AS size, min(id) AS lot, count(*) AS lots FROM worded WHERE len(words) > 0 GROUP BY words),
pairs AS (
  SELECT a.lot AS lot_a, b.lot AS lot_b, len(list_intersect(a.words, b.words)) AS shared, a.size + b.size AS sizes,
         a.lots AS lots_a, b.lots AS lots_b
  FROM sets a JOIN sets b ON a.lot < b.lot AND a.size * 4 >= b.size * 3 AND b.size * 4 >= a.size * 3)
SELECT lot_a, lot_b, shared / (sizes - shared) AS similarity, lots_a, lots_b FROM pairs
WHERE shared * 4 >= (sizes - shared) * 3
UNION ALL SELECT lot, lot, 1.0, lots, lots FROM sets WHERE lots > 1
