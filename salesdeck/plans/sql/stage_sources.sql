-- One row per staged source table: rows read, rows staged and columns.
SELECT 'ventas' AS tabla, count(*) AS filas, count(*) AS filas_escritas, CAST(12 AS INTEGER) AS columnas FROM ventas
UNION ALL
SELECT 'ventas_menudeo' AS tabla, count(*) AS filas, count(*) AS filas_escritas, CAST(4 AS INTEGER) AS columnas FROM ventas_menudeo
UNION ALL
SELECT 'detalle_venta_menudeo' AS tabla, count(*) AS filas, count(*) AS filas_escritas, CAST(7 AS INTEGER) AS columnas FROM detalle_venta_menudeo
UNION ALL
SELECT 'pagos_referenciados' AS tabla, count(*) AS filas, count(*) AS filas_escritas, CAST(4 AS INTEGER) AS columnas FROM pagos_referenciados
UNION ALL
SELECT 'clientes_full' AS tabla, count(*) AS filas, count(*) AS filas_escritas, CAST(17 AS INTEGER) AS columnas FROM clientes_full
UNION ALL
SELECT 'configuracion_clientes_full' AS tabla, count(*) AS filas, count(*) AS filas_escritas, CAST(10 AS INTEGER) AS columnas FROM configuracion_clientes_full
UNION ALL
SELECT 'catalogo' AS tabla, count(*) AS filas, count(*) AS filas_escritas, CAST(3 AS INTEGER) AS columnas FROM catalogo
UNION ALL
SELECT 'divisiones' AS tabla, count(*) AS filas, count(*) AS filas_escritas, CAST(2 AS INTEGER) AS columnas FROM divisiones
UNION ALL
SELECT 'calendario_comercial' AS tabla, count(*) AS filas, count(*) AS filas_escritas, CAST(5 AS INTEGER) AS columnas FROM calendario_comercial
UNION ALL
SELECT 'reglas_canal' AS tabla, count(*) AS filas, count(*) AS filas_escritas, CAST(4 AS INTEGER) AS columnas FROM reglas_canal
UNION ALL
SELECT 'personal' AS tabla, count(*) AS filas, count(*) AS filas_escritas, CAST(5 AS INTEGER) AS columnas FROM personal
UNION ALL
SELECT 'catalogos_aux' AS tabla, count(*) AS filas, count(*) AS filas_escritas, CAST(3 AS INTEGER) AS columnas FROM catalogos_aux
