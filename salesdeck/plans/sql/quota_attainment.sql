-- Sales per customer and branch in 2026 against quota.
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
q AS (
    SELECT t.*, a.nombre AS tipo FROM configuracion_clientes_full t
    JOIN aux a ON a.dominio = 'tipo_cliente' AND a.id = t.idtipo
    WHERE t.idcliente IN (SELECT id FROM clientes_full) AND strip_accents(lower(a.nombre)) <> 'salon'),
k AS (SELECT *, row_number() OVER (PARTITION BY idcliente, idsucursal ORDER BY cuota_inicial ASC NULLS LAST, cuota ASC NULLS LAST,
        descuento_pct ASC NULLS LAST, idtipo ASC NULLS LAST, idnivel ASC NULLS LAST, iddirector ASC NULLS LAST,
        idejecutivo ASC NULLS LAST, idcoordinador ASC NULLS LAST) AS rn FROM q),
sold AS (SELECT idcliente_full, idsucursal, sum(total) AS v, count(*) AS p FROM ventas WHERE year(fecha_venta) = 2026 GROUP BY 1, 2)
SELECT k.idcliente, k.idsucursal, k.cuota, coalesce(sold.v, 0) AS ventas, coalesce(sold.p, 0) AS pedidos,
       CASE WHEN k.cuota > 0 THEN CAST(coalesce(sold.v, 0) AS DOUBLE) / CAST(k.cuota AS DOUBLE) END AS avance
FROM k JOIN cust_channel cc ON cc.idcliente = k.idcliente AND cc.idsucursal = k.idsucursal
LEFT JOIN sold ON sold.idcliente_full = k.idcliente AND sold.idsucursal = k.idsucursal
WHERE k.rn = 1 AND cc.canal <> 'pruebas'
