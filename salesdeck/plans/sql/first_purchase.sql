-- One row per non-salon customer with a paid sale: first purchase sale, date and first payment date.
WITH aux AS (SELECT DISTINCT dominio, id, nombre FROM catalogos_aux),
t AS (
    SELECT idcliente_full, min(fecha_venta) AS t
    FROM ventas WHERE idcliente_full IS NOT NULL AND adeudo = 0 AND fecha_venta IS NOT NULL
    GROUP BY idcliente_full
),
chosen AS (
    SELECT v.idcliente_full, t.t, min(v.id) AS idventa
    FROM ventas v JOIN t ON t.idcliente_full = v.idcliente_full AND v.fecha_venta = t.t
    WHERE TRUE 
    GROUP BY v.idcliente_full, t.t
),
branch AS (
    SELECT tc.idcliente, min(tc.idsucursal) AS idsucursal
    FROM configuracion_clientes_full tc
    JOIN aux a ON a.dominio = 'tipo_cliente' AND a.id = tc.idtipo
    WHERE strip_accents(lower(a.nombre)) <> 'salon'
    GROUP BY tc.idcliente
),
pay AS (SELECT idventa, min(CAST(fecha_autorizacion AS DATE)) AS d FROM pagos_referenciados GROUP BY idventa)
SELECT c.nombre || ' ' || c.apellidos AS nombre_cliente, ch.idventa, ch.idcliente_full AS idcliente,
       CAST(ch.t AS DATE) AS primer_compra, pay.d AS fecha_pago, b.idsucursal
FROM chosen ch
JOIN clientes_full c ON c.id = ch.idcliente_full
JOIN branch b ON b.idcliente = ch.idcliente_full
LEFT JOIN pay ON pay.idventa = ch.idventa
