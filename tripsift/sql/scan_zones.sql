SELECT h3_index, zone, borough, location_id FROM z
