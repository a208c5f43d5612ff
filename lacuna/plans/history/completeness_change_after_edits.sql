WITH last_edits AS (
    SELECT * FROM term_edits
    QUALIFY row_number() OVER (PARTITION BY term_row_id ORDER BY edited_at DESC, edit_id DESC) = 1
),
merged AS (
    SELECT * FROM entity_terms ANTI JOIN term_edits USING (term_row_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (edit_id, edited_at, logged_at, edit_kind) FROM last_edits WHERE edit_kind <> 'delete'
)
SELECT term_language AS language, term_type,
       count(DISTINCT term_full_entity_id) FILTER (state = 'before') AS items_before,
       count(DISTINCT term_full_entity_id) FILTER (state = 'after') AS items_after,
       count(DISTINCT term_full_entity_id) - items_before AS gained,
       count(DISTINCT term_full_entity_id) - items_after AS lost
FROM (SELECT *, 'before' AS state FROM entity_terms UNION ALL SELECT *, 'after' FROM merged)
WHERE term_entity_type = 'item' AND term_text <> '' AND term_full_entity_id || term_language || term_type IS NOT NULL
GROUP BY term_language, term_type
