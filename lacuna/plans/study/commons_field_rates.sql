WITH flags AS (
    SELECT item, unnest([1, 2, 3, 4, 5]) AS position,
           unnest([has_label, has_description, has_alias, has_group, has_different_from]) AS present
    FROM commons_flags
)
SELECT position, section, field, count(*) FILTER (present) AS with_value, count(present) AS total,
       printf('%.1f%%', (2000 * with_value + total) // nullif(2 * total, 0) / 10) AS prop
FROM commons_report_fields
LEFT JOIN flags USING (position)
GROUP BY position, section, field
