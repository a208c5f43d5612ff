WITH last_edits AS (
    SELECT * FROM term_edits
    QUALIFY row_number() OVER (PARTITION BY term_row_id ORDER BY edited_at DESC, edit_id DESC) = 1
),
merged AS (
    SELECT * FROM entity_terms ANTI JOIN term_edits USING (term_row_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (edit_id, edited_at, logged_at, edit_kind) FROM last_edits WHERE edit_kind <> 'delete'
)
SELECT * FROM merged
