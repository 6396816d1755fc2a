-- Monthly sales, orders and buying customers per branch and channel.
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
sp AS (SELECT * FROM s WHERE canal <> 'pruebas')
SELECT idsucursal, canal, CAST(date_trunc('month', fecha_venta) AS DATE) AS mes, sum(total) AS ventas, count(*) AS pedidos,
       count(DISTINCT idcliente_full) AS clientes
FROM sp GROUP BY 1, 2, 3
