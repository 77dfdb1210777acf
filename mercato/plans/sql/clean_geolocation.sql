SELECT * FROM clean_geolocation
