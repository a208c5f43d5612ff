SELECT language, name, count(DISTINCT entity) AS items,
       count(DISTINCT entity) FILTER (term_type = 'label') AS as_label,
       items - as_label AS only_as_alias, min(entity) AS first_entity
FROM item_names
GROUP BY language, name
HAVING items >= 2
