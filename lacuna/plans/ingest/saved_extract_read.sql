WITH split AS (
    SELECT line_no, CAST(split_part(line_text, chr(9), 1) AS BIGINT) AS example,
           [nullif(nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, ''), 'NA')
            FOR f IN regexp_extract_all(line_text, '\t("(?:[^"]|"")*"|[^"\t]*)', 1)] AS f
    FROM extract_lines
    WHERE regexp_full_match(line_text, '[0-9]{1,18}(\t("([^"]|"")*"|[^"\t]*)){10}')
),
saved AS (
    SELECT line_no, example, f[1] AS entity, f[2] AS label, f[3] AS language, f[4] AS description,
           f[5] AS instance_of, f[6] AS instance_of_label, f[7] AS taxon_common_name, f[8] AS alias,
           f[9] AS group_item, f[10] AS group_label
    FROM split
)
SELECT * FROM saved
