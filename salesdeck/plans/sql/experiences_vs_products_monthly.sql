-- Monthly sales split into experience-type and product-type sales.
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
months AS (SELECT CAST(m AS DATE) AS mes FROM range(DATE '2025-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(m)),
exp_products AS (SELECT c.id FROM catalogo c JOIN divisiones d ON c.division = d.id WHERE strip_accents(lower(d.division)) IN ('experiencias', 'eventos')),
exp_sales AS (SELECT DISTINCT vm.idventa FROM ventas_menudeo vm JOIN detalle_venta_menudeo dv ON dv.idventa_menudeo = vm.id
              WHERE dv.idcatalogo IN (SELECT id FROM exp_products) AND vm.idventa IS NOT NULL),
x AS (SELECT CAST(date_trunc('month', sp.fecha_venta) AS DATE) AS mes, CASE WHEN e.idventa IS NOT NULL THEN 'Experiencias' ELSE 'Productos' END AS tipo, sp.total
      FROM sp LEFT JOIN exp_sales e ON e.idventa = sp.id),
agg AS (SELECT mes, tipo, sum(total) AS ventas, count(*) AS pedidos FROM x GROUP BY 1, 2),
grid AS (SELECT mes, tipo FROM months, (VALUES ('Experiencias'), ('Productos')) t(tipo))
SELECT grid.mes, grid.tipo, coalesce(ventas, 0) AS ventas, coalesce(pedidos, 0) AS pedidos FROM grid LEFT JOIN agg ON agg.mes = grid.mes AND agg.tipo = grid.tipo
