-- Due and completion instants as ISO text with milliseconds and the UTC offset.
SELECT id,
       strftime(timezone('UTC', date), '%Y-%m-%dT%H:%M:%S.%g') || '+00:00' AS date_text,
       strftime(timezone('UTC', completed_date), '%Y-%m-%dT%H:%M:%S.%g') || '+00:00' AS completed_text
FROM calendar_todos
