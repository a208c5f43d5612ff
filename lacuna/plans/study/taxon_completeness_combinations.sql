WITH signatures AS (
    SELECT CAST(count(*) AS INTEGER) AS n_fields, string_agg(field, ', ' ORDER BY field) AS fields
    FROM taxon_fields
    WHERE in_sample AND present
    GROUP BY entity
),
counted AS (
    SELECT n_fields, fields, count(*) AS items, (SELECT count(*) FROM signatures) AS total
    FROM signatures
    GROUP BY n_fields, fields
)
SELECT CAST(row_number() OVER (ORDER BY items DESC, fields) AS INTEGER) AS position, *,
       printf('%.3f%%', (200000 * items + total) // nullif(2 * total, 0) / 1000) AS prop
FROM counted
