-- Each month of 2026 against the same month of 2025.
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
agg AS (SELECT month(fecha_venta) AS mes, sum(total) FILTER (WHERE year(fecha_venta) = 2025) AS a, sum(total) FILTER (WHERE year(fecha_venta) = 2026) AS b,
               count(*) FILTER (WHERE year(fecha_venta) = 2025) AS pa, count(*) FILTER (WHERE year(fecha_venta) = 2026) AS pb FROM sp GROUP BY 1),
m AS (SELECT CAST(i AS INTEGER) AS mes FROM range(1, 13) t(i))
SELECT m.mes, coalesce(a, 0) AS ventas_2025, coalesce(b, 0) AS ventas_2026, coalesce(pa, 0) AS pedidos_2025, coalesce(pb, 0) AS pedidos_2026,
       CAST(coalesce(b, 0) - coalesce(a, 0) AS DOUBLE) / nullif(CAST(coalesce(a, 0) AS DOUBLE), 0) AS variacion
FROM m LEFT JOIN agg ON agg.mes = m.mes
