-- What each sale says was paid against its authorized payments, each counted once.
WITH pay AS (SELECT DISTINCT idventa, referencia, monto, fecha_autorizacion FROM pagos_referenciados),
ids AS (SELECT id AS idventa FROM ventas UNION SELECT idventa FROM pay),
auth AS (SELECT idventa, count(*) AS pagos, coalesce(sum(monto), 0) AS autorizado FROM pay WHERE fecha_autorizacion IS NOT NULL GROUP BY idventa)
SELECT i.idventa, v.id IS NOT NULL AS existe, v.total - v.adeudo AS cobrado, coalesce(a.pagos, 0) AS pagos,
       coalesce(a.autorizado, 0) AS autorizado, coalesce(a.autorizado, 0) - (v.total - v.adeudo) AS diferencia
FROM ids i LEFT JOIN ventas v ON v.id = i.idventa LEFT JOIN auth a ON a.idventa IS NOT DISTINCT FROM i.idventa
