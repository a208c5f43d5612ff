WITH assigned AS (
    SELECT *, unnest([CASE WHEN in_sample THEN 'sample' ELSE 'rest' END, 'all']) AS population FROM taxon_flags
)
SELECT population, count(entity) AS taxons,
       count(*) FILTER (has_label) AS with_label, count(*) FILTER (has_description) AS with_description,
       with_label / nullif(taxons, 0) AS label_share, with_description / nullif(taxons, 0) AS description_share
FROM (VALUES ('sample'), ('rest'), ('all')) AS populations(population)
LEFT JOIN assigned USING (population)
GROUP BY population
