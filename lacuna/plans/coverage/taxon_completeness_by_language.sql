WITH present AS (
    SELECT entity, language, list(field) AS fields
    FROM (SELECT entity, language, term_type AS field FROM item_terms
          WHERE term_type IN ('label', 'description', 'alias')
          UNION SELECT entity, language, 'common_name' FROM stated_names)
    JOIN all_taxons USING (entity)
    GROUP BY entity, language
)
SELECT language, language_name, (SELECT count(*) FROM all_taxons) AS taxons,
       count(*) FILTER ('label' IN fields) AS with_label,
       count(*) FILTER ('description' IN fields) AS with_description,
       count(*) FILTER ('alias' IN fields) AS with_alias,
       count(*) FILTER ('common_name' IN fields) AS with_common_name,
       count(*) AS with_any,
       count(*) FILTER (len(fields) = 4) AS with_all
FROM present
LEFT JOIN language_codes ON language_code = language
GROUP BY language, language_name
