-- Week-over-week sales growth per channel on the Monday week spine.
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
weeks AS (SELECT CAST(w AS DATE) AS semana FROM range(DATE '2024-12-30', DATE '2027-01-04', INTERVAL 7 DAY) t(w)),
agg AS (SELECT canal, CAST(date_trunc('week', fecha_venta) AS DATE) AS semana, sum(total) AS ventas, count(*) AS pedidos FROM sp GROUP BY 1, 2),
f AS (SELECT c.canal, w.semana, coalesce(a.ventas, 0) AS ventas, coalesce(a.pedidos, 0) AS pedidos
      FROM (SELECT DISTINCT canal FROM sp) c CROSS JOIN weeks w LEFT JOIN agg a ON a.canal = c.canal AND a.semana = w.semana),
g AS (SELECT *, lag(ventas) OVER (PARTITION BY canal ORDER BY semana) AS ventas_anterior FROM f)
SELECT canal, semana, ventas, pedidos, ventas_anterior,
       CAST(ventas - ventas_anterior AS DOUBLE) / nullif(CAST(ventas_anterior AS DOUBLE), 0) AS crecimiento FROM g
