SELECT nullif(h3_index, '') AS h3_index, nullif(zone, '') AS zone, nullif(borough, '') AS borough, location_id FROM zones
