-- Organizer identity and publishing user per procedure.
SELECT p.id, c.id AS organizer_id, c.short_name AS organizer_name, c.inn AS organizer_inn,
       c.kpp AS organizer_kpp, c.ogrn AS organizer_ogrn, u.id AS user_id, u.username AS user_username
FROM procedures p
LEFT JOIN contragents c ON c.id = p.organizer_contragent_id
LEFT JOIN users u ON u.id = p.organizer_user_id
