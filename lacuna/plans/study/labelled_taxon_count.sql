SELECT count(*) AS taxons, count(*) FILTER (has_label) AS labelled, taxons - labelled AS unlabelled,
       labelled / nullif(taxons, 0) AS labelled_share
FROM taxon_flags
