SELECT 1 AS source_no, 'taxon_common_names' AS source_name, entity, language,
       text AS taxon_common_name, NULL AS alias
FROM stated_names JOIN all_taxons USING (entity)
UNION ALL
SELECT 2, 'aliases', entity, language, NULL, text
FROM item_aliases JOIN all_taxons USING (entity)
