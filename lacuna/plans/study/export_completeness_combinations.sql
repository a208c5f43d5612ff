WITH split AS (
    SELECT [CASE WHEN f NOT IN ('', 'NA', 'NULL') THEN f END FOR f IN string_split(line_text, chr(9))] AS f
    FROM rollup_lines
    WHERE NOT regexp_matches(line_text, 'JAVA_TOOL_OPTIONS|parquet\.hadoop|WARN:|:WARN')
),
parsed AS (
    SELECT f[1] AS entity, f[2] AS term_type, f[3] AS term_texts,
           [p FOR p IN string_split(f[3], ', ') IF p <> ''] AS texts,
           [p FOR p IN string_split(f[4], ', ') IF p <> ''] AS aliases,
           [p FOR p IN string_split(f[5], ', ') IF p <> ''] AS tcns
    FROM split
    WHERE len(f) = 5 AND f[1] <> 'entity'
),
present AS (
    SELECT entity, 'alias(es)' AS field FROM parsed WHERE len(aliases) > 0
    UNION SELECT entity, 'description' FROM parsed WHERE term_type = 'description' AND term_texts IS NOT NULL
    UNION SELECT entity, 'label' FROM parsed WHERE term_type = 'label' AND len(texts) > 0
    UNION SELECT entity, 'taxon common name(s)' FROM parsed WHERE len(tcns) > 0
),
signatures AS (
    SELECT CAST(count(*) AS INTEGER) AS n_fields, string_agg(field, ', ' ORDER BY field) AS fields
    FROM present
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
