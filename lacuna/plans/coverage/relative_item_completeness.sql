WITH held AS (
    SELECT DISTINCT entity, class_id, property FROM memberships JOIN stated USING (entity) WHERE property <> 'P31'
),
expected AS (SELECT class_id, property, count(*) AS peers FROM held GROUP BY class_id, property)
SELECT m.entity, m.class_id, count(h.property) AS n_properties,
       coalesce(sum(peers) FILTER (h.property IS NOT NULL), 0) / sum(peers) AS score
FROM memberships m
LEFT JOIN expected e ON e.class_id = m.class_id
LEFT JOIN held h ON h.entity = m.entity AND h.class_id = m.class_id AND h.property = e.property
GROUP BY m.entity, m.class_id
