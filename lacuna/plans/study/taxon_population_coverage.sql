SELECT count(*) AS taxons, count(*) FILTER (in_sample) AS sampled,
       count(*) FILTER (has_alias) AS with_alias, count(*) FILTER (has_common_name) AS with_common_name,
       format('{:,}', sampled) AS sampled_text,
       printf('%.2f%%', (20000 * sampled + taxons) // nullif(2 * taxons, 0) / 100) AS sampled_prop,
       printf('%.3f%%', (200000 * with_alias + taxons) // nullif(2 * taxons, 0) / 1000) AS alias_prop,
       printf('%.3f%%', (200000 * with_common_name + taxons) // nullif(2 * taxons, 0) / 1000) AS common_name_prop,
       current_date AS as_of
FROM taxon_flags
