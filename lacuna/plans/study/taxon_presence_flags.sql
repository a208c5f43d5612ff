SELECT entity AS item, field, present FROM taxon_fields WHERE in_sample
