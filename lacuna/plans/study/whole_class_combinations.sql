SELECT has_label, has_description, has_alias, has_common_name, count(*) AS items,
       count(*) / (SELECT count(*) FROM all_taxons) AS share
FROM taxon_flags
GROUP BY has_label, has_description, has_alias, has_common_name
