-- Unbroken periods of each organisation and feature, and the tenders published within them.
WITH g AS (
  SELECT contragent_id, feature_id, coalesce(date_begin, TIMESTAMPTZ '-infinity') AS b,
         coalesce(date_end, TIMESTAMPTZ 'infinity') AS e
  FROM contragent_features WHERE actual AND feature_id IN (SELECT id FROM features)),
valid AS (SELECT DISTINCT * FROM g WHERE b < e),
starts AS (
  SELECT DISTINCT contragent_id, feature_id, b FROM valid v WHERE NOT EXISTS (
    SELECT 1 FROM valid o WHERE o.contragent_id = v.contragent_id AND o.feature_id = v.feature_id AND o.b < v.b AND o.e >= v.b)),
stops AS (
  SELECT DISTINCT contragent_id, feature_id, e FROM valid v WHERE NOT EXISTS (
    SELECT 1 FROM valid o WHERE o.contragent_id = v.contragent_id AND o.feature_id = v.feature_id AND o.b <= v.e AND o.e > v.e)),
periods AS (
  SELECT s.contragent_id, s.feature_id, s.b, min(x.e) AS e
  FROM starts s JOIN stops x ON x.contragent_id = s.contragent_id AND x.feature_id = s.feature_id AND x.e > s.b
  GROUP BY ALL)
SELECT contragent_id, feature_id, f.name AS feature_name,
       CASE WHEN isfinite(b) THEN b END AS held_from, CASE WHEN isfinite(e) THEN e END AS held_until,
       (SELECT count(*) FROM procedures p WHERE p.organizer_contragent_id = contragent_id
        AND p.date_published >= b AND p.date_published < e) AS tenders_published
FROM periods JOIN features f ON f.id = feature_id
