SELECT raw_h3_index AS h3_index, zone, borough, location_id FROM z WHERE h3_index IS NULL
