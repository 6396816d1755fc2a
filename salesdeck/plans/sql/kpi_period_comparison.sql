-- Two date ranges side by side per channel.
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
x AS (SELECT canal, total,
             fecha_venta >= TIMESTAMP '2026-01-01' AND fecha_venta < TIMESTAMP '2026-07-01' AS cur,
             fecha_venta >= TIMESTAMP '2025-01-01' AND fecha_venta < TIMESTAMP '2025-07-01' AS base
      FROM s_all WHERE canal <> 'pruebas'),
agg AS (SELECT canal, coalesce(sum(total) FILTER (WHERE cur), 0) AS ventas_actual, coalesce(sum(total) FILTER (WHERE base), 0) AS ventas_base,
               count(*) FILTER (WHERE cur) AS pedidos_actual, count(*) FILTER (WHERE base) AS pedidos_base
        FROM x WHERE cur OR base GROUP BY canal)
SELECT canal, ventas_actual, ventas_base, pedidos_actual, pedidos_base, ventas_actual - ventas_base AS diferencia,
       CAST(ventas_actual - ventas_base AS DOUBLE) / nullif(CAST(ventas_base AS DOUBLE), 0) AS variacion FROM agg
