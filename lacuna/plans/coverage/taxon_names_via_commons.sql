WITH pointers AS (
    SELECT target AS entity, entity AS item
    FROM group_links JOIN all_commons USING (entity)
    WHERE target IN (SELECT entity FROM all_taxons)
),
offers AS (
    SELECT p.entity, l.text, count(*) AS holders
    FROM pointers p
    JOIN readable_labels l ON l.entity = p.item AND l.language = 'en'
    JOIN taxon_values t ON t.entity = p.entity
    WHERE NOT list_contains(t.labels || t.aliases || t.common_names, l.text)
    GROUP BY p.entity, l.text
)
SELECT entity, count(*) AS commons_items,
       (SELECT count(*) FROM offers WHERE entity = p.entity) AS offered_names,
       (SELECT first(text ORDER BY holders DESC, text) FROM offers WHERE entity = p.entity) AS best_name,
       entity IN (SELECT entity FROM stated_names WHERE language = 'en') AS has_common_name
FROM pointers p
GROUP BY entity
