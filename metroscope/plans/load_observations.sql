SELECT * FROM obs_dedup
