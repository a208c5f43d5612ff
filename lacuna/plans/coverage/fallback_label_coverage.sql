WITH RECURSIVE chains(reader, language) AS (
    SELECT language_code, language_code FROM language_codes
    UNION
    SELECT reader, fallback_code FROM chains JOIN language_codes ON language_code = language
)
SELECT reader AS language,
       count(DISTINCT entity) FILTER (c.language = reader) AS own,
       count(DISTINCT entity) - own AS via_fallback,
       (SELECT count(*) FROM all_taxons) - count(DISTINCT entity) AS bare_id
FROM chains c
LEFT JOIN (SELECT * FROM item_labels JOIN all_taxons USING (entity)) l ON l.language = c.language
GROUP BY reader
