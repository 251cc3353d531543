-- Publishing user's full name and publisher line per procedure.
SELECT p.id, concat_ws(' ', u.last_name, u.first_name, u.middle_name) AS user_fullname,
       CASE WHEN coalesce(p.eis_registry_number = p.registry_number, false) THEN '-'
            ELSE concat_ws(' ', u.last_name, u.first_name, u.middle_name,
                           '(' || coalesce(u.username, '') || ')') END AS publicator_user_info
FROM procedures p LEFT JOIN users u ON u.id = p.organizer_user_id
