-- Salons buying retail for the first time each month.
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
per AS (SELECT idcliente_full, CAST(date_trunc('month', min(fecha_venta)) AS DATE) AS mes, CAST(date_trunc('month', max(fecha_venta)) AS DATE) AS last
        FROM ventas_menudeo WHERE idcliente_full IS NOT NULL AND fecha_venta IS NOT NULL GROUP BY 1),
agg AS (SELECT mes, count(*) AS n, count(*) FILTER (WHERE last > mes) AS r FROM per GROUP BY 1),
months AS (SELECT CAST(m AS DATE) AS mes FROM range(DATE '2025-01-01', (SELECT CAST(date_trunc('month', max(fecha_venta)) AS DATE) FROM ventas_menudeo) + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(m))
SELECT months.mes, coalesce(n, 0) AS salones_nuevos, coalesce(r, 0) AS con_recompra FROM months LEFT JOIN agg ON agg.mes = months.mes
