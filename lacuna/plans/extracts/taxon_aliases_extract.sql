SELECT entity, text AS alias
FROM item_aliases JOIN all_taxons USING (entity)
WHERE language = 'en'
