-- The names and types of the 22 play fields.
SELECT column_name, column_type FROM (DESCRIBE extended_plays) WHERE column_name <> 'listener_id'
