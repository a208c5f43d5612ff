WITH weighted AS (
    SELECT DISTINCT entity, language, name,
           max(CASE WHEN NOT isnan(term_weight) THEN term_weight ELSE 0 END) OVER (PARTITION BY entity, language)
               AS weight
    FROM item_names
),
prefixes AS (
    SELECT *, left(name, typed) AS prefix
    FROM (SELECT *, CAST(unnest(generate_series(1, length(name))) AS INTEGER) AS typed FROM weighted)
),
places AS (
    SELECT language, prefix, entity,
           row_number() OVER (PARTITION BY language, prefix ORDER BY bool_or(name = prefix) DESC, weight DESC, entity)
               AS place
    FROM prefixes
    GROUP BY language, prefix, entity, weight
)
SELECT entity, language, name,
       min(typed) FILTER (place <= 10) AS typed_to_show, min(typed) FILTER (place = 1) AS typed_to_lead
FROM prefixes JOIN places USING (language, prefix, entity)
GROUP BY entity, language, name
