SELECT rbd, nullif(nombre, '') AS nombre FROM schools
