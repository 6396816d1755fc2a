-- Rows of the star schema's tables, and how many each dimension needs beyond its source. EXCEPT treats nulls as equal.
WITH headers AS (
    SELECT idcliente_full AS cliente, idsucursal, CAST(fecha_venta AS DATE) AS fecha
    FROM ventas WHERE year(fecha_venta) IN (2025, 2026)
),
lines AS (
    SELECT v.idcliente_full AS cliente, v.idsucursal, CAST(v.fecha_venta AS DATE) AS fecha, d.idcatalogo
    FROM detalle_venta_menudeo d
    JOIN ventas_menudeo t ON t.id = d.idventa_menudeo
    JOIN ventas v ON v.id = t.idventa
    WHERE CAST(v.fecha_venta AS DATE) > DATE '2024-12-31'
),
customers AS (
    SELECT DISTINCT t.idcliente, t.idsucursal
    FROM configuracion_clientes_full t
    JOIN (SELECT DISTINCT id, nombre FROM catalogos_aux WHERE dominio = 'tipo_cliente') a ON a.id = t.idtipo
    WHERE t.idcliente IN (SELECT id FROM clientes_full) AND strip_accents(lower(a.nombre)) <> 'salon'
),
more_customers AS (
    (SELECT cliente, idsucursal FROM headers UNION SELECT cliente, idsucursal FROM lines) EXCEPT SELECT * FROM customers
),
more_products AS (SELECT idcatalogo FROM lines EXCEPT SELECT id FROM catalogo),
more_dates AS ((SELECT fecha FROM headers UNION SELECT fecha FROM lines) EXCEPT SELECT fecha FROM calendario_comercial)
SELECT 'hechos_ventas' AS tabla, (SELECT count(*) FROM headers) AS filas, 0 AS agregadas
UNION ALL SELECT 'hechos_menudeo', (SELECT count(*) FROM lines), 0
UNION ALL SELECT 'dim_cliente', (SELECT count(*) FROM customers) + count(*), count(*) FROM more_customers
UNION ALL SELECT 'dim_producto', (SELECT count(*) FROM catalogo) + count(*), count(*) FROM more_products
UNION ALL SELECT 'dim_fecha', (SELECT count(*) FROM calendario_comercial) + count(*), count(*) FROM more_dates
