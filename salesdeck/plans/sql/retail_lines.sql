-- One row per ticket line whose sale is dated after 2024-12-31.
WITH names AS (
    SELECT DISTINCT t.idcliente, t.idsucursal, c.nombre || ' ' || c.apellidos AS nombre
    FROM configuracion_clientes_full t JOIN clientes_full c ON c.id = t.idcliente
)
SELECT CAST(v.fecha_venta AS DATE) AS fecha_venta, v.id AS idventa, v.idsucursal,
       n.nombre AS nombre_distribuidor, v.idcliente_full AS id_distribuidor, vm.idcliente_full AS id_salon,
       v.status AS status_venta, dv.idventa_menudeo, dv.idcatalogo, dv.idpromocion, dv.idoferta,
       p.producto AS nombre_producto, dv.cantidad, dv.precio_unitario AS precio_unitario_publico,
       dv.importe AS importe_precio_publico, d.division
FROM detalle_venta_menudeo dv
JOIN ventas_menudeo vm ON vm.id = dv.idventa_menudeo
JOIN ventas v ON v.id = vm.idventa
LEFT JOIN catalogo p ON p.id = dv.idcatalogo
LEFT JOIN divisiones d ON d.id = p.division
LEFT JOIN names n ON n.idcliente = v.idcliente_full AND n.idsucursal = v.idsucursal
WHERE CAST(v.fecha_venta AS DATE) > DATE '2024-12-31'
