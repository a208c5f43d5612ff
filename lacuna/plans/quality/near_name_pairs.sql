-- Two names are one edit apart if, for some cut, they agree before it and after it, and at most one
-- character of each lies in the cut.
WITH named AS (
    SELECT language, name, list(DISTINCT entity) AS items, row_number() OVER (ORDER BY language, name) AS id
    FROM item_names
    WHERE language IN ('en', 'es') AND length(name) >= 5
    GROUP BY language, name
),
cuts AS (
    SELECT id, language, md5(left(name, cut)) AS head,
           unnest([md5(substr(name, cut + 1)), md5(substr(name, cut + 2))]) AS tail
    FROM (SELECT id, language, name, unnest(range(length(name) + 1)) AS cut FROM named)
),
pairs AS (
    SELECT DISTINCT a.id AS id_a, b.id AS id_b
    FROM cuts a JOIN cuts b USING (language, head, tail)
    WHERE a.id < b.id
)
SELECT a.language, a.name AS name_a, b.name AS name_b, len(a.items) AS items_a, len(b.items) AS items_b,
       len(list_intersect(a.items, b.items)) AS items_both
FROM pairs JOIN named a ON a.id = id_a JOIN named b ON b.id = id_b
