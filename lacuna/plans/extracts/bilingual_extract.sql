WITH labelled_groups AS (
    SELECT g.entity, g.target, l.language, l.text FROM group_links g JOIN item_labels l ON l.entity = g.target
)
SELECT r.list_pos AS example, r.entity, l.text AS label, l.language, d.text AS description,
       m.class_id AS instance_of, coalesce(c.text, m.class_id) AS instance_of_label,
       n.text AS taxon_common_name, a.text AS alias, g.target AS group_item, g.text AS group_label
FROM review_list r
JOIN memberships m ON m.entity = r.entity
JOIN item_labels l ON l.entity = r.entity AND l.language IN ('en', 'es')
LEFT JOIN english_label c ON c.entity = m.class_id
LEFT JOIN item_descriptions d ON d.entity = r.entity AND d.language = l.language
LEFT JOIN stated_names n ON n.entity = r.entity AND n.language = l.language
LEFT JOIN item_aliases a ON a.entity = r.entity AND a.language = l.language
LEFT JOIN labelled_groups g ON g.entity = r.entity AND g.language = l.language
