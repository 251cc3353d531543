-- Groups of organisations that share a tax code, register code or full name, directly or through others.
WITH RECURSIVE codes AS (
  SELECT id, unnest(['inn', 'ogrn', 'name']) AS kind, unnest([inn, ogrn, full_name]) AS value FROM contragents),
tidy AS (SELECT id, kind, trim(regexp_replace(lower(value), '[\s\x{a0}]+', ' ', 'g')) AS value FROM codes),
links AS (
  SELECT DISTINCT a.id AS a, b.id AS b FROM tidy a JOIN tidy b ON a.kind = b.kind AND a.value = b.value AND a.id <> b.id
  WHERE a.value <> ''),
reached AS (
  SELECT a AS id, b AS other FROM links
  UNION SELECT r.id, l.b FROM reached r JOIN links l ON l.a = r.other),
grouped AS (SELECT id, least(id, min(other)) AS representative_id FROM reached GROUP BY id)
SELECT id, representative_id, count(*) OVER (PARTITION BY representative_id) AS group_size FROM grouped
