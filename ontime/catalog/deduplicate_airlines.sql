SELECT DISTINCT iata_code, airline FROM airlines
