SELECT * FROM loaded_regions
