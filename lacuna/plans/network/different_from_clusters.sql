WITH RECURSIVE linked AS (
    SELECT * FROM (SELECT entity, target FROM different_links UNION SELECT target, entity FROM different_links)
    WHERE entity <> target
),
-- A cluster's smallest id is smaller than all its neighbours, so only such ids need to spread.
reached AS (
    SELECT entity, entity AS origin FROM linked GROUP BY entity HAVING entity < min(target)
    UNION
    SELECT target, origin FROM reached JOIN linked USING (entity)
)
SELECT entity, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size,
       (SELECT count(*) FROM linked WHERE entity = r.entity) AS neighbours
FROM reached r
GROUP BY entity
