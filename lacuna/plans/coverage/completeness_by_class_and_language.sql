WITH present AS (
    SELECT entity, language, list(DISTINCT term_type) AS fields
    FROM item_terms
    WHERE term_type IN ('label', 'description', 'alias')
    GROUP BY entity, language
)
SELECT class_id, language, members,
       count(*) FILTER ('label' IN fields) AS with_label,
       count(*) FILTER ('description' IN fields) AS with_description,
       count(*) FILTER ('alias' IN fields) AS with_alias,
       count(*) FILTER (len(fields) = 3) AS with_all,
       with_label / members AS label_share
FROM (SELECT *, count(*) OVER (PARTITION BY class_id) AS members FROM memberships)
JOIN present USING (entity)
GROUP BY class_id, language, members
