SELECT language, text AS description, count(*) AS estimated_rows,
       CAST(sum(count(*)) OVER (PARTITION BY language) AS BIGINT) AS total
FROM item_terms
WHERE term_type = 'description'
GROUP BY language, text
QUALIFY 100 * estimated_rows >= total
