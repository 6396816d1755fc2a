-- Source rows breaking the relations and rules the datasets rely on, one row per check.
SELECT 'lineas_sin_ticket' AS chequeo, 'detalle_venta_menudeo' AS tabla, count(*) AS filas
FROM detalle_venta_menudeo WHERE idventa_menudeo IS NULL OR idventa_menudeo NOT IN (SELECT id FROM ventas_menudeo)
UNION ALL
SELECT 'lineas_producto_desconocido', 'detalle_venta_menudeo', count(*)
FROM detalle_venta_menudeo WHERE idcatalogo IS NULL OR idcatalogo NOT IN (SELECT id FROM catalogo)
UNION ALL
SELECT 'lineas_repetidas', 'detalle_venta_menudeo', (SELECT count(*) FROM detalle_venta_menudeo) - (SELECT count(*) FROM (SELECT DISTINCT * FROM detalle_venta_menudeo))
UNION ALL
SELECT 'tickets_sin_venta', 'ventas_menudeo', count(*)
FROM ventas_menudeo WHERE idventa IS NULL OR idventa NOT IN (SELECT id FROM ventas)
UNION ALL
SELECT 'pagos_sin_venta', 'pagos_referenciados', count(*)
FROM pagos_referenciados WHERE idventa IS NULL OR idventa NOT IN (SELECT id FROM ventas)
UNION ALL
SELECT 'ventas_sin_cliente', 'ventas', count(*)
FROM ventas WHERE idcliente_full IS NULL OR idcliente_full NOT IN (SELECT id FROM clientes_full)
UNION ALL
SELECT 'ventas_fuera_de_sucursal', 'ventas', count(*)
FROM ventas v WHERE v.idcliente_full IN (SELECT id FROM clientes_full)
  AND NOT EXISTS (SELECT 1 FROM configuracion_clientes_full t WHERE t.idcliente = v.idcliente_full AND t.idsucursal = v.idsucursal)
UNION ALL
SELECT 'ventas_sin_fecha', 'ventas', count(*) FROM ventas WHERE fecha_venta IS NULL
UNION ALL
SELECT 'ventas_adeudo_negativo', 'ventas', count(*) FROM ventas WHERE adeudo < 0
UNION ALL
SELECT 'terminos_repetidos', 'configuracion_clientes_full', (SELECT count(*) FROM configuracion_clientes_full) - (SELECT count(*) FROM (SELECT DISTINCT idcliente, idsucursal FROM configuracion_clientes_full))
