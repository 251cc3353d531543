-- Each viewer's latest accepted payload as upcoming and past agenda cards.
WITH bodies AS (
  SELECT payload_id, viewer_id, fetched_at, trim(body, E' \t\n\r') AS t FROM feed_payloads),
arrays AS (
  SELECT payload_id, viewer_id, fetched_at, t,
         CASE WHEN json_valid(t) AND json_type(t) = 'ARRAY' THEN CAST(json_array_length(t) AS INTEGER) END AS n
  FROM bodies),
raw AS (
  SELECT payload_id, viewer_id, fetched_at, unnest(json_extract(t, '$[*]')) AS e,
         CAST(unnest(range(n)) AS INTEGER) AS position
  FROM arrays WHERE n > 0),
elements AS (
  SELECT *, coalesce(json_type(e) = 'OBJECT', false) AS is_object FROM raw),
typed AS (
  SELECT payload_id, viewer_id, fetched_at, position, is_object, e,
         CASE WHEN is_object AND (json_type(e, '$.id') IN ('BIGINT', 'UBIGINT')
                                  OR (json_type(e, '$.id') = 'VARCHAR'
                                      AND regexp_full_match(json_extract_string(e, '$.id'), '-?[0-9]+')))
              THEN TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) END AS id,
         CASE WHEN is_object AND (json_type(e, '$.lot_number') IN ('BIGINT', 'UBIGINT')
                                  OR (json_type(e, '$.lot_number') = 'VARCHAR'
                                      AND regexp_full_match(json_extract_string(e, '$.lot_number'), '-?[0-9]+')))
              THEN TRY_CAST(json_extract_string(e, '$.lot_number') AS BIGINT) END AS lot_number_64,
         CASE WHEN is_object THEN json_extract_string(e, '$.name') END AS name,
         CASE WHEN is_object THEN json_extract_string(e, '$.date') END AS date,
         CASE WHEN is_object THEN json_extract_string(e, '$.event_full_number') END AS event_full_number,
         CASE WHEN is_object THEN json_extract_string(e, '$.lot_name') END AS lot_name,
         CASE WHEN is_object THEN json_extract_string(e, '$.organizer_name') END AS organizer_name,
         CASE WHEN is_object THEN json_extract_string(e, '$.organizer_inn') END AS organizer_inn,
         CASE WHEN is_object THEN json_extract_string(e, '$.organizer_kpp') END AS organizer_kpp,
         CASE WHEN is_object THEN json_extract_string(e, '$.organizer_ogrn') END AS organizer_ogrn,
         CASE WHEN is_object THEN json_extract_string(e, '$.user_fullname') END AS user_fullname,
         CASE WHEN is_object THEN json_extract_string(e, '$.status') END AS status,
         CASE WHEN is_object THEN list_has_all(json_keys(e), ['id', 'name', 'date', 'event_full_number',
              'lot_number', 'lot_name', 'organizer_name', 'organizer_inn', 'organizer_kpp',
              'organizer_ogrn', 'user_fullname', 'status']) ELSE false END AS has_keys
  FROM elements),
timed AS (
  SELECT *,
         CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}(Z|[+-](0\d|1[0-8]):[0-5]\d)')
              THEN TRY_CAST(replace(date, 'Z', '+00:00') AS TIMESTAMPTZ) END AS event_ts
  FROM typed),
events AS (
  SELECT *, CASE WHEN event_ts IS NOT NULL THEN CAST(substr(date, 1, 23) AS TIMESTAMP) END AS event_local,
         has_keys AND id IS NOT NULL AND lot_number_64 IS NOT NULL AND event_ts IS NOT NULL AS element_ok
  FROM timed),
verdicts AS (
  SELECT a.payload_id, a.viewer_id, a.fetched_at, a.n AS element_count,
         a.n IS NOT NULL AND coalesce((SELECT bool_and(x.element_ok) FROM events x
                                       WHERE x.payload_id = a.payload_id), true) AS accepted
  FROM arrays a),
loaded AS (
  SELECT ev.*, CAST(ev.event_local AS DATE) AS event_day, v.viewer_id AS payload_viewer
  FROM events ev JOIN verdicts v ON v.payload_id = ev.payload_id WHERE v.accepted),
latest AS (
  SELECT viewer_id, arg_max(payload_id, (fetched_at, payload_id)) AS payload_id
  FROM verdicts WHERE accepted GROUP BY viewer_id),
screen AS (
  SELECT l.*, s.viewer_id AS screen_viewer FROM loaded l JOIN latest s ON s.payload_id = l.payload_id)
SELECT screen_viewer AS viewer_id, position,
       CASE WHEN event_day >= DATE '2025-02-14' THEN 'upcoming' ELSE 'past' END AS list,
       id, name, strftime(event_local, '%d.%m.%Y %H:%M') AS time_text,
       strftime(event_local, '%d.%m.%Y') AS day_text, event_full_number,
       CAST(lot_number_64 AS INTEGER) AS lot_number, lot_name, organizer_name, organizer_inn,
       organizer_kpp, organizer_ogrn, user_fullname
FROM screen
