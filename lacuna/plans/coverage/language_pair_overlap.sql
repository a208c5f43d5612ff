WITH labelled AS (SELECT language, list(DISTINCT entity) AS items FROM item_labels GROUP BY language)
SELECT s.language AS source_language, t.language AS target_language,
       len(list_intersect(s.items, t.items)) AS in_both,
       len(s.items) - in_both AS only_source,
       in_both / list_unique(s.items || t.items) AS jaccard
FROM labelled s JOIN labelled t ON s.language <> t.language
