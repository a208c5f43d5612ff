WITH staged AS (SELECT entity FROM staged_aliases UNION SELECT entity FROM staged_common_names)
SELECT entity,
       (SELECT min(text) FROM item_descriptions WHERE entity = s.entity AND language = 'en') AS description,
       list_sort(ARRAY(SELECT text FROM item_labels WHERE entity = s.entity AND language = 'en')) AS labels,
       list_sort(ARRAY(SELECT text FROM item_aliases WHERE entity = s.entity AND language = 'en')) AS term_aliases,
       list_sort(ARRAY(SELECT DISTINCT alias FROM staged_aliases
                       WHERE entity = s.entity AND alias <> '')) AS query_aliases,
       list_sort(ARRAY(SELECT DISTINCT taxon_common_name FROM staged_common_names
                       WHERE entity = s.entity AND taxon_common_name <> '')) AS common_names
FROM staged s
WHERE entity <> 'entity'
