SELECT DISTINCT raw_h3_index, h3_index FROM z WHERE raw_h3_index IS NOT NULL
