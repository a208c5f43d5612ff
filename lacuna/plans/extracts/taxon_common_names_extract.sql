SELECT entity, text AS taxon_common_name
FROM stated_names JOIN all_taxons USING (entity)
WHERE language = 'en'
