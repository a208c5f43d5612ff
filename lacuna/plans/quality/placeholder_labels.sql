SELECT entity, language, text AS label,
       CASE WHEN text = entity THEN 'own_id'
            WHEN regexp_full_match(text, 'Q[0-9]+') THEN 'other_id'
            ELSE 'prefix_only'
       END AS kind
FROM item_labels
WHERE regexp_matches(text, '^Q[0-9]')
