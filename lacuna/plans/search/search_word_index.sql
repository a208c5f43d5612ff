WITH occurrences AS (
    SELECT entity, term_type, unnest(regexp_extract_all(lower(text), '[\pL\pM\p{Nd}]+')) AS word
    FROM (SELECT DISTINCT entity, term_type, text FROM item_terms WHERE language = 'en')
    WHERE term_type IN ('label', 'description', 'alias')
)
SELECT word, entity, count(*) FILTER (term_type <> 'description') AS in_labels,
       count(*) FILTER (term_type = 'description') AS in_descriptions,
       count(*) OVER (PARTITION BY word) AS word_items
FROM occurrences
GROUP BY word, entity
