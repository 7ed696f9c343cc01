SELECT DISTINCT parameter_name, units_of_measure FROM air_s
