SELECT DISTINCT iata_code, airport, city, state, country, latitude, longitude FROM airports
