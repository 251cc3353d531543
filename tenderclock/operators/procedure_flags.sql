-- Whether organisation 1 organises each procedure, and whether it is archived.
SELECT id, organizer_contragent_id = 1 AS is_user_organizer, date_archived IS NOT NULL AS archived
FROM procedures
