WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY entity) AS size
    FROM (SELECT DISTINCT entity, language, name FROM item_names)
    QUALIFY size >= 4
)
SELECT a.entity AS entity_a, b.entity AS entity_b, count(*) AS shared,
       shared / (a.size + b.size - shared) AS jaccard
FROM members a JOIN members b USING (language, name)
WHERE a.entity < b.entity
GROUP BY a.entity, b.entity, a.size, b.size
HAVING 10 * shared >= 7 * (a.size + b.size - shared)
