WITH flags AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS position,
           unnest([count(*) FILTER (item_label <> '' AND NOT regexp_matches(item_label, '^Q[0-9]')),
                   count(*) FILTER (item_desc <> ''),
                   count(*) FILTER (replace(aliases, ', ', '') <> ''),
                   count(*) FILTER (regexp_matches(group_item, 'Q[0-9]+$')),
                   count(*) FILTER (regexp_matches(different_from, 'Q[0-9]+$'))]) > 0 AS present
    FROM commons_bindings
    WHERE regexp_matches(item, 'Q[0-9]+$')
    GROUP BY regexp_extract(item, 'Q[0-9]+$')
)
SELECT position, section, field, count(*) FILTER (present) AS with_value, count(present) AS total,
       printf('%.1f%%', (2000 * with_value + total) // nullif(2 * total, 0) / 10) AS prop
FROM commons_report_fields
LEFT JOIN flags USING (position)
GROUP BY position, section, field
