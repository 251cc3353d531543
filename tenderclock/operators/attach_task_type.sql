-- Task type attributes; tasks of unknown type vanish.
SELECT t.id, ty.description AS name, ty.action AS button_action, ty.no_time, ty.order_number,
       ty.pseudo, ty.type
FROM calendar_todos t JOIN vocab_calendar_todo_types ty ON ty.id = t.type_id
