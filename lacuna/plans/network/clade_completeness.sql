WITH RECURSIVE lineage AS (
    SELECT entity, target AS ancestor FROM parent_links
    UNION
    SELECT l.entity, p.target FROM lineage l JOIN parent_links p ON p.entity = l.ancestor
)
SELECT ancestor, count(*) AS descendants,
       count(*) FILTER (has_label) AS with_label, count(*) FILTER (has_description) AS with_description,
       count(*) FILTER (has_alias) AS with_alias, count(*) FILTER (has_common_name) AS with_common_name
FROM lineage JOIN taxon_flags USING (entity)
WHERE ancestor <> entity
GROUP BY ancestor
