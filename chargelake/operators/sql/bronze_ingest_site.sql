WITH {{layers:bronze}}
SELECT * FROM bronze WHERE site = (SELECT min(site) FROM bronze)
