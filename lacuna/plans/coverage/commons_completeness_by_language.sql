WITH via_group AS (
    SELECT g.entity, l.language FROM group_links g JOIN readable_labels l ON l.entity = g.target
),
present AS (
    SELECT entity, language, 'label' AS field FROM readable_labels
    UNION SELECT entity, language, 'description' FROM item_descriptions
    UNION SELECT entity, language, 'alias' FROM item_aliases
    UNION SELECT entity, language, 'group' FROM via_group
    UNION SELECT entity, language, 'only_group' FROM via_group ANTI JOIN readable_labels USING (entity, language)
)
SELECT language_code AS language, (SELECT count(*) FROM all_commons) AS commons,
       count(*) FILTER (field = 'label') AS with_label,
       count(*) FILTER (field = 'description') AS with_description,
       count(*) FILTER (field = 'alias') AS with_alias,
       count(*) FILTER (field = 'group') AS with_labelled_group,
       count(*) FILTER (field = 'only_group') AS only_group_labelled
FROM language_codes
LEFT JOIN (SELECT * FROM present JOIN all_commons USING (entity)) p ON p.language = language_code
GROUP BY language_code
