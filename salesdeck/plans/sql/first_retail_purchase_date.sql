-- Date of each salon's first retail ticket.
SELECT idcliente_full AS idcliente, min(CAST(fecha_venta AS DATE)) AS primer_compra
FROM ventas_menudeo WHERE idcliente_full IS NOT NULL
GROUP BY idcliente_full
