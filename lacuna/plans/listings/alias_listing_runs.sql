SELECT row_number() OVER listing AS position, entity, language, text AS alias,
       CASE WHEN entity IS DISTINCT FROM lag(entity) OVER listing THEN entity END AS entity_shown,
       CASE WHEN text = min(text) OVER (PARTITION BY entity, language)
            THEN CASE language WHEN 'en' THEN 'English' ELSE 'Spanish' END
       END AS language_shown,
       count(*) OVER (PARTITION BY entity) AS entity_rows,
       count(*) OVER (PARTITION BY entity, language) AS language_rows
FROM item_aliases JOIN all_taxons USING (entity)
WHERE language IN ('en', 'es')
WINDOW listing AS (ORDER BY entity, language, text)
