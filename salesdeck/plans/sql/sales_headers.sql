-- One row per sale dated in 2025 or 2026 with its type and earliest payment authorization.
WITH exp_products AS (
    SELECT c.id
    FROM catalogo c JOIN divisiones d ON c.division = d.id
    WHERE strip_accents(lower(d.division)) IN ('experiencias', 'eventos')
), exp_sales AS (
    SELECT DISTINCT vm.idventa
    FROM ventas_menudeo vm JOIN detalle_venta_menudeo dv ON dv.idventa_menudeo = vm.id
    WHERE dv.idcatalogo IN (SELECT id FROM exp_products) AND vm.idventa IS NOT NULL
), pay AS (
    SELECT idventa, min(fecha_autorizacion) AS fecha_autorizacion
    FROM pagos_referenciados GROUP BY idventa
)
SELECT v.id AS idventa, v.fecha_venta, v.idcliente_full AS idcliente, v.descuento,
       v.total AS total_precio_distribuidor, v.adeudo, v.extraido, v.empaquetado, v.timbrado,
       v.ventas_directas, v.status,
       CASE WHEN e.idventa IS NOT NULL THEN 'Experiencias' ELSE 'Productos' END AS tipo,
       v.idsucursal, pay.fecha_autorizacion
FROM ventas v
LEFT JOIN exp_sales e ON e.idventa = v.id
LEFT JOIN pay ON pay.idventa = v.id
WHERE year(v.fecha_venta) IN (2025, 2026)
