SELECT * FROM consolidated WHERE year(fecha_tx) >= 2025
