-- Ticket lines that cannot be tied to a sale or product, with the first failing check.
SELECT * FROM (
    SELECT dv.idventa_menudeo, dv.idcatalogo, dv.idpromocion, dv.idoferta, dv.cantidad, dv.precio_unitario, dv.importe,
           CASE WHEN vm.id IS NULL THEN 'sin_ticket'
                WHEN v.id IS NULL THEN 'sin_venta'
                WHEN c.id IS NULL THEN 'sin_producto'
                WHEN dv.cantidad IS NULL THEN 'cantidad_nula'
                WHEN dv.importe IS NULL THEN 'importe_nulo' END AS motivo
    FROM detalle_venta_menudeo dv
    LEFT JOIN ventas_menudeo vm ON vm.id = dv.idventa_menudeo
    LEFT JOIN ventas v ON v.id = vm.idventa
    LEFT JOIN catalogo c ON c.id = dv.idcatalogo
) WHERE motivo IS NOT NULL
