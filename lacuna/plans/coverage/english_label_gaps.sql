WITH reach AS (SELECT language, count(DISTINCT entity) AS items FROM item_labels GROUP BY language)
SELECT entity, CAST(count(DISTINCT language) AS INTEGER) AS n_languages,
       first(language ORDER BY items DESC, language) AS donor_language,
       first(text ORDER BY items DESC, language, text) AS donor_label,
       entity IN (SELECT entity FROM item_descriptions WHERE language = 'en') AS has_description
FROM item_labels JOIN reach USING (language)
WHERE entity NOT IN (SELECT entity FROM english_label)
GROUP BY entity
