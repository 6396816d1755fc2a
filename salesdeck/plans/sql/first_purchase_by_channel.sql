-- New customers per month of first purchase and channel.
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
fpb AS (SELECT tc.idcliente, min(tc.idsucursal) AS idsucursal FROM configuracion_clientes_full tc JOIN aux a ON a.dominio = 'tipo_cliente' AND a.id = tc.idtipo
        WHERE strip_accents(lower(a.nombre)) <> 'salon' GROUP BY 1),
fp AS (SELECT fpt.idcliente_full AS idcliente, CAST(fpt.t AS DATE) AS primer_compra, fpb.idsucursal FROM fpt
       JOIN clientes_full c ON c.id = fpt.idcliente_full JOIN fpb ON fpb.idcliente = fpt.idcliente_full),
x AS (SELECT fp.primer_compra, coalesce(cc.canal, 'sin_asignar') AS canal FROM fp
      LEFT JOIN cust_channel cc ON cc.idcliente = fp.idcliente AND cc.idsucursal = fp.idsucursal
      WHERE fp.primer_compra >= DATE '2025-01-01' AND fp.primer_compra < DATE '2027-01-01')
SELECT CAST(date_trunc('month', primer_compra) AS DATE) AS mes, canal, count(*) AS clientes_nuevos FROM x WHERE canal <> 'pruebas' GROUP BY 1, 2
