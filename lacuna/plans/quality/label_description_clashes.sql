SELECT language, l.text AS label, d.text AS description, entity,
       count(*) OVER pairing AS items, min(entity) OVER pairing AS first_entity
FROM item_labels l JOIN item_descriptions d USING (entity, language)
WINDOW pairing AS (PARTITION BY language, l.text, d.text)
QUALIFY items >= 2
