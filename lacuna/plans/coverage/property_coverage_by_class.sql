SELECT class_id, property, members, count(DISTINCT entity) AS with_property, with_property / members AS share
FROM (SELECT *, count(*) OVER (PARTITION BY class_id) AS members FROM memberships)
JOIN stated USING (entity)
WHERE property <> 'P31'
GROUP BY class_id, property, members
