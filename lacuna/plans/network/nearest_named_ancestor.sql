WITH RECURSIVE named AS (
    SELECT entity, min(text) AS common_name FROM stated_names WHERE language = 'en' GROUP BY entity
),
unnamed AS (SELECT entity FROM all_taxons ANTI JOIN named USING (entity)),
walks AS (
    SELECT entity, entity AS ancestor, 0 AS steps, [entity] AS visited FROM unnamed
    UNION ALL
    SELECT w.entity, p.target, w.steps + 1, list_append(w.visited, p.target)
    FROM walks w JOIN parent_links p ON p.entity = w.ancestor
    WHERE NOT list_contains(w.visited, p.target)
),
nearest AS (
    SELECT w.entity, ancestor, steps, common_name
    FROM walks w JOIN named n ON n.entity = w.ancestor
    QUALIFY row_number() OVER (PARTITION BY w.entity ORDER BY steps, ancestor) = 1
)
SELECT * FROM unnamed LEFT JOIN nearest USING (entity)
