-- Monthly online scorecard.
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
agg AS (SELECT CAST(date_trunc('month', fecha_venta) AS DATE) AS mes, sum(total) FILTER (WHERE canal = 'ecommerce') AS vo,
               count(*) FILTER (WHERE canal = 'ecommerce') AS po, sum(total) AS vt FROM sp GROUP BY 1),
f AS (SELECT m.mes, coalesce(a.vo, 0) AS vo, coalesce(a.po, 0) AS po, coalesce(a.vt, 0) AS vt FROM months m LEFT JOIN agg a ON a.mes = m.mes),
g AS (SELECT *, lag(vo) OVER (ORDER BY mes) AS prev FROM f)
SELECT mes, vo AS ventas_online, po AS pedidos_online, CAST(vo AS DOUBLE) / nullif(po, 0) AS ticket_promedio_online,
       CAST(vo - prev AS DOUBLE) / nullif(CAST(prev AS DOUBLE), 0) AS crecimiento_online,
       CAST(vo AS DOUBLE) / nullif(CAST(vt AS DOUBLE), 0) AS participacion_online FROM g
