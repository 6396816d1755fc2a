-- Per month of sale: authorized sales and authorization lag.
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
pay AS (SELECT idventa, min(fecha_autorizacion) AS a FROM pagos_referenciados GROUP BY 1),
x AS (SELECT CAST(date_trunc('month', sp.fecha_venta) AS DATE) AS mes, pay.a,
             epoch(pay.a) - epoch(sp.fecha_venta) AS secs FROM sp LEFT JOIN pay ON pay.idventa = sp.id),
agg AS (SELECT mes, count(*) AS pedidos, count(a) AS pedidos_autorizados, avg(secs / 86400.0) AS dias_promedio,
               count(*) FILTER (WHERE secs / 86400.0 <= 7) AS en_7_dias FROM x GROUP BY 1)
SELECT m.mes, coalesce(pedidos, 0) AS pedidos, coalesce(pedidos_autorizados, 0) AS pedidos_autorizados, dias_promedio, coalesce(en_7_dias, 0) AS en_7_dias
FROM months m LEFT JOIN agg ON agg.mes = m.mes
