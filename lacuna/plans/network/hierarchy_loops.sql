WITH RECURSIVE links AS (
    SELECT DISTINCT property, entity, value AS target FROM stated WHERE property IN ('P7001', 'P7002')
),
reached AS (
    SELECT * FROM links
    UNION
    SELECT r.property, r.entity, l.target FROM reached r JOIN links l ON l.property = r.property AND l.entity = r.target
),
mutual AS (SELECT * FROM reached INTERSECT SELECT property, target, entity FROM reached),
looped AS (SELECT property, entity, min(target) AS loop_id, count(*) AS size FROM mutual GROUP BY property, entity),
walks AS (
    SELECT *, entity AS place, 0 AS steps FROM looped
    UNION
    SELECT w.* REPLACE (l.target AS place, w.steps + 1 AS steps)
    FROM walks w JOIN links l ON l.property = w.property AND l.entity = w.place
    WHERE w.steps < w.size
)
SELECT property, entity, loop_id, min(steps) AS loop_length
FROM walks
WHERE place = entity AND steps > 0
GROUP BY property, entity, loop_id
