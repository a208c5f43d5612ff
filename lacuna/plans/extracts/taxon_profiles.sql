SELECT * FROM taxon_values WHERE len(aliases) > 0 OR len(common_names) > 0
