-- Retention of monthly first-purchase cohorts.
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
fpt AS (SELECT idcliente_full, min(fecha_venta) AS t FROM ventas WHERE idcliente_full IS NOT NULL AND adeudo = 0 AND fecha_venta IS NOT NULL GROUP BY 1),
fpb AS (SELECT tc.idcliente FROM configuracion_clientes_full tc JOIN aux a ON a.dominio = 'tipo_cliente' AND a.id = tc.idtipo
        WHERE strip_accents(lower(a.nombre)) <> 'salon' GROUP BY 1),
fp AS (SELECT fpt.idcliente_full AS idcliente, CAST(fpt.t AS DATE) AS primer_compra FROM fpt
       JOIN clientes_full c ON c.id = fpt.idcliente_full JOIN fpb ON fpb.idcliente = fpt.idcliente_full),
mem AS (SELECT idcliente, CAST(date_trunc('month', primer_compra) AS DATE) AS cohorte FROM fp
        WHERE primer_compra >= DATE '2025-01-01' AND primer_compra < DATE '2027-01-01'),
sizes AS (SELECT cohorte, count(*) AS n FROM mem GROUP BY 1),
act AS (SELECT DISTINCT idcliente_full AS idcliente, CAST(date_trunc('month', fecha_venta) AS DATE) AS mes FROM sp WHERE idcliente_full IS NOT NULL),
hits AS (SELECT mem.cohorte, CAST(datediff('month', mem.cohorte, act.mes) AS INTEGER) AS k, count(*) AS activos
         FROM mem JOIN act ON act.idcliente = mem.idcliente AND act.mes >= mem.cohorte GROUP BY 1, 2),
grid AS (SELECT cohorte, n, CAST(k AS INTEGER) AS k FROM sizes, range(0, 24) t(k) WHERE k <= datediff('month', cohorte, DATE '2026-12-01'))
SELECT grid.cohorte, grid.k AS meses_desde, grid.n AS clientes_cohorte, coalesce(hits.activos, 0) AS activos,
       CAST(coalesce(hits.activos, 0) AS DOUBLE) / grid.n AS tasa
FROM grid LEFT JOIN hits ON hits.cohorte = grid.cohorte AND hits.k = grid.k
