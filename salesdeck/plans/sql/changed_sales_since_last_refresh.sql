-- Sales whose own row, tickets, lines or payments differ between two snapshots.
WITH was_lines AS (SELECT t.idventa, d.* FROM detalle_venta_menudeo_anterior d JOIN ventas_menudeo_anterior t ON t.id = d.idventa_menudeo),
now_lines AS (SELECT t.idventa, d.* FROM detalle_venta_menudeo d JOIN ventas_menudeo t ON t.id = d.idventa_menudeo),
changed AS (
    SELECT id AS idventa FROM (FROM ventas_anterior EXCEPT ALL FROM ventas)
    UNION SELECT id FROM (FROM ventas EXCEPT ALL FROM ventas_anterior)
    UNION SELECT idventa FROM (FROM ventas_menudeo_anterior EXCEPT ALL FROM ventas_menudeo)
    UNION SELECT idventa FROM (FROM ventas_menudeo EXCEPT ALL FROM ventas_menudeo_anterior)
    UNION SELECT idventa FROM (FROM was_lines EXCEPT ALL FROM now_lines)
    UNION SELECT idventa FROM (FROM now_lines EXCEPT ALL FROM was_lines)
    UNION SELECT idventa FROM (FROM pagos_referenciados_anterior EXCEPT ALL FROM pagos_referenciados)
    UNION SELECT idventa FROM (FROM pagos_referenciados EXCEPT ALL FROM pagos_referenciados_anterior)
)
SELECT idventa FROM changed WHERE idventa IN (SELECT id FROM ventas UNION SELECT id FROM ventas_anterior)
