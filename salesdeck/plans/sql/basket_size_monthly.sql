-- Average retail basket per month.
WITH aux AS (SELECT DISTINCT dominio, id, nombre FROM catalogos_aux),
dim_pairs AS (
    SELECT DISTINCT t.idcliente, t.idsucursal
    FROM configuracion_clientes_full t
    JOIN aux a ON a.dominio = 'tipo_cliente' AND a.id = t.idtipo
    WHERE t.idcliente IN (SELECT id FROM clientes_full) AND strip_accents(lower(a.nombre)) <> 'salon'
),
chan AS (
    SELECT idsucursal, idprosalon, arg_min(lower(etiqueta), (prioridad, lower(etiqueta))) AS etiqueta
    FROM reglas_canal GROUP BY idsucursal, idprosalon
),
cust_channel AS (
    SELECT p.idcliente, p.idsucursal, coalesce(ch.etiqueta, 'distribuidor') AS canal
    FROM dim_pairs p JOIN clientes_full c ON c.id = p.idcliente
    LEFT JOIN chan ch ON ch.idsucursal = p.idsucursal AND ch.idprosalon = c.idprosalon
),
s_all AS (
    SELECT v.*, coalesce(cc.canal, 'sin_asignar') AS canal
    FROM ventas v
    LEFT JOIN cust_channel cc ON cc.idcliente = v.idcliente_full AND cc.idsucursal = v.idsucursal
),
s AS (SELECT * FROM s_all WHERE year(fecha_venta) IN (2025, 2026)),
sp AS (SELECT * FROM s WHERE canal <> 'pruebas'),
l AS (
    SELECT CAST(v.fecha_venta AS DATE) AS fecha_venta, v.id AS idventa, v.idsucursal,
           v.idcliente_full AS id_distribuidor, vm.idcliente_full AS id_salon, dv.idventa_menudeo,
           dv.idcatalogo, dv.idpromocion, dv.cantidad, dv.importe AS importe_precio_publico,
           d.division, p.producto AS nombre_producto, coalesce(cc.canal, 'sin_asignar') AS canal
    FROM detalle_venta_menudeo dv
    JOIN ventas_menudeo vm ON vm.id = dv.idventa_menudeo
    JOIN ventas v ON v.id = vm.idventa
    LEFT JOIN catalogo p ON p.id = dv.idcatalogo
    LEFT JOIN divisiones d ON d.id = p.division
    LEFT JOIN cust_channel cc ON cc.idcliente = v.idcliente_full AND cc.idsucursal = v.idsucursal
    WHERE CAST(v.fecha_venta AS DATE) > DATE '2024-12-31'
),
lp AS (SELECT * FROM l WHERE canal <> 'pruebas')
SELECT CAST(date_trunc('month', fecha_venta) AS DATE) AS mes, count(DISTINCT idventa_menudeo) AS tickets,
       CAST(count(*) AS DOUBLE) / count(DISTINCT idventa_menudeo) AS lineas_por_ticket,
       CAST(sum(cantidad) AS DOUBLE) / count(DISTINCT idventa_menudeo) AS unidades_por_ticket,
       CAST(sum(importe_precio_publico) AS DOUBLE) / count(DISTINCT idventa_menudeo) AS importe_por_ticket
FROM lp GROUP BY 1
