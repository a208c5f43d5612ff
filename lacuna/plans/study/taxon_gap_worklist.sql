SELECT entity, in_sample, CAST(count(*) AS INTEGER) AS n_missing,
       string_agg(field, ', ' ORDER BY field) AS missing_fields
FROM taxon_fields
WHERE NOT present
GROUP BY entity, in_sample
