SELECT tabla, count(line_no) - count(reason) AS registros, count(reason) AS rejected
FROM (VALUES ('dim_pelicula', 'Dimensión Película'), ('dim_usuario', 'Dimensión Usuario'),
             ('dim_fecha', 'Dimensión Fecha'), ('fact_rating', 'Tabla Hechos Rating')) names(table_name, tabla)
LEFT JOIN export_lines USING (table_name)
GROUP BY ALL
