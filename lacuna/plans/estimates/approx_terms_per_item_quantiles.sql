WITH sizes AS (
    SELECT class_id, count(term_type) AS size
    FROM memberships
    LEFT JOIN (SELECT DISTINCT entity, language, term_type, text FROM item_terms) USING (entity)
    GROUP BY class_id, entity
)
SELECT class_id, members, sorted[(50 * members + 99) // 100] AS p50,
       sorted[(90 * members + 99) // 100] AS p90, sorted[(99 * members + 99) // 100] AS p99
FROM (SELECT class_id, count(*) AS members, list(size ORDER BY size) AS sorted FROM sizes GROUP BY class_id)
