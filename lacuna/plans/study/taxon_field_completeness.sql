WITH counted AS (
    SELECT field, count(*) FILTER (present) AS with_value, count(*) FILTER (NOT present) AS without_value,
           count(present) AS total
    FROM (VALUES ('alias(es)'), ('description'), ('label'), ('taxon common name(s)')) AS report(field)
    LEFT JOIN (SELECT * FROM taxon_fields WHERE in_sample) USING (field)
    GROUP BY field
),
scaled AS (
    SELECT n, unnest(['', 'K', 'M', 'B', 'T']) AS suffix,
           unnest([floor(100 * n / power(1000, p) + 0.5) / 100 FOR p IN range(5)]) AS amount
    FROM (SELECT with_value AS n FROM counted UNION SELECT without_value FROM counted)
),
abbreviations AS (
    SELECT n, arg_min(rtrim(rtrim(printf('%.2f', amount), '0'), '.') || suffix, (-amount, suffix)) AS text
    FROM scaled
    WHERE amount < 1000 OR suffix = 'T'
    GROUP BY n
)
SELECT *,
       printf('%.3f%%', (200000 * with_value + total) // nullif(2 * total, 0) / 1000) AS with_prop,
       printf('%.3f%%', (200000 * without_value + total) // nullif(2 * total, 0) / 1000) AS without_prop,
       (SELECT text FROM abbreviations WHERE n = with_value) AS with_short,
       (SELECT text FROM abbreviations WHERE n = without_value) AS without_short
FROM counted
