WITH flags AS (
    SELECT item, unnest([1, 2, 3, 4, 5]) AS position,
           unnest([has_label, has_description, has_alias, has_group, has_different_from]) AS present
    FROM commons_flags
),
signatures AS (
    SELECT CAST(count(*) AS INTEGER) AS n_fields, string_agg(field, ', ' ORDER BY position) AS fields
    FROM flags JOIN commons_report_fields USING (position)
    WHERE present
    GROUP BY item
),
counted AS (
    SELECT n_fields, fields, count(*) AS items, (SELECT count(*) FROM signatures) AS total
    FROM signatures
    GROUP BY n_fields, fields
)
SELECT CAST(row_number() OVER (ORDER BY n_fields DESC, items DESC, fields) AS INTEGER) AS position, n_fields,
       CAST(count(*) OVER (PARTITION BY n_fields) AS INTEGER) AS section_size, fields, items, total,
       printf('%.2f%%', (20000 * items + total) // nullif(2 * total, 0) / 100) AS prop
FROM counted
