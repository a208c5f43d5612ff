SELECT term_row_id, edit_id AS last_edit_id, edit_kind = 'delete' AS deleted,
       term_full_entity_id AS entity, term_language AS language, term_type, term_text
FROM term_edits
QUALIFY row_number() OVER (PARTITION BY term_row_id ORDER BY edited_at DESC, edit_id DESC) = 1
