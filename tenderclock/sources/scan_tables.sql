-- Row count of every source table, repeated rows included.
SELECT 'calendar_todos' AS table_name, count(*) AS row_count FROM calendar_todos
UNION ALL SELECT 'vocab_calendar_todo_types' AS table_name, count(*) AS row_count FROM vocab_calendar_todo_types
UNION ALL SELECT 'vocab_procedure_steps' AS table_name, count(*) AS row_count FROM vocab_procedure_steps
UNION ALL SELECT 'procedures' AS table_name, count(*) AS row_count FROM procedures
UNION ALL SELECT 'lots' AS table_name, count(*) AS row_count FROM lots
UNION ALL SELECT 'lot_stats' AS table_name, count(*) AS row_count FROM lot_stats
UNION ALL SELECT 'lot_customers' AS table_name, count(*) AS row_count FROM lot_customers
UNION ALL SELECT 'contragents' AS table_name, count(*) AS row_count FROM contragents
UNION ALL SELECT 'users' AS table_name, count(*) AS row_count FROM users
UNION ALL SELECT 'procedure_steps' AS table_name, count(*) AS row_count FROM procedure_steps
UNION ALL SELECT 'protocol' AS table_name, count(*) AS row_count FROM protocol
UNION ALL SELECT 'feed_payloads' AS table_name, count(*) AS row_count FROM feed_payloads
