-- Commercial periods of 2026 against 2025.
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
agg AS (SELECT c.periodo, sum(x.total) FILTER (WHERE c.anio_comercial = 2025) AS a, sum(x.total) FILTER (WHERE c.anio_comercial = 2026) AS b
        FROM s_all x JOIN calendario_comercial c ON c.fecha = CAST(x.fecha_venta AS DATE)
        WHERE x.canal <> 'pruebas' AND c.anio_comercial IN (2025, 2026) GROUP BY 1),
p AS (SELECT CAST(i AS INTEGER) AS periodo FROM range(1, 14) t(i))
SELECT p.periodo, coalesce(agg.a, 0) AS ventas_anterior, coalesce(agg.b, 0) AS ventas_actual,
       CAST(coalesce(agg.b, 0) - coalesce(agg.a, 0) AS DOUBLE) / nullif(CAST(coalesce(agg.a, 0) AS DOUBLE), 0) AS variacion
FROM p LEFT JOIN agg ON agg.periodo = p.periodo
