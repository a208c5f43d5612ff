SELECT entity, language, name AS name_key, min(text) AS common_name,
       EXISTS (FROM item_labels l WHERE l.entity = n.entity AND l.language = n.language) AS has_label
FROM (SELECT *, lower(text) AS name FROM stated_names JOIN all_taxons USING (entity)) n
ANTI JOIN item_names USING (entity, language, name)
GROUP BY entity, language, name
