SELECT 'taxons' AS study, unnest(['label', 'description', 'alias', 'common_name']) AS field,
       unnest([count(*) FILTER (has_label), count(*) FILTER (has_description),
               count(*) FILTER (has_alias), count(*) FILTER (has_common_name)]) AS with_value,
       count(*) AS studied, (SELECT count(*) FROM all_taxons) AS class_size
FROM taxon_flags
WHERE in_sample
UNION ALL
SELECT 'commons', unnest(['label', 'description', 'alias', 'of_qualifier', 'different_from']),
       unnest([count(*) FILTER (has_label), count(*) FILTER (has_description), count(*) FILTER (has_alias),
               count(*) FILTER (has_group), count(*) FILTER (has_different_from)]),
       count(*), count(*)
FROM commons_flags
