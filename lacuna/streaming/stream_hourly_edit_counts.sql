SELECT CAST(edited_at AS DATE) AS edit_date, CAST(hour(edited_at) AS INTEGER) AS edit_hour,
       term_language AS language, count(DISTINCT edit_id) AS edits,
       count(DISTINCT edit_id) FILTER (edit_kind = 'insert') AS inserts,
       count(DISTINCT edit_id) FILTER (edit_kind = 'update') AS updates,
       count(DISTINCT edit_id) FILTER (edit_kind = 'delete') AS deletes,
       count(DISTINCT edit_id) FILTER (logged_at > edited_at + INTERVAL 10 MINUTE) AS late_edits
FROM term_edits
WHERE term_language IS NOT NULL
GROUP BY ALL
