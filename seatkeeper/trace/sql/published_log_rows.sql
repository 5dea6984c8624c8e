SELECT * FROM declaration_log WHERE cargado_vitrina = 1
