-- Earliest payment authorization and payment counts for every sale.
SELECT v.id AS idventa, min(p.fecha_autorizacion) AS primer_pago,
       CAST(count(p.idventa) AS BIGINT) AS pagos, CAST(count(p.fecha_autorizacion) AS BIGINT) AS pagos_autorizados
FROM ventas v LEFT JOIN pagos_referenciados p ON p.idventa = v.id
GROUP BY v.id
