-- Sales per month and branch in two refreshes, and what changed in between.
WITH a AS (SELECT id, CAST(date_trunc('month', fecha_venta) AS DATE) AS mes, idsucursal AS s, coalesce(total, 0) AS t FROM ventas_anterior),
b AS (SELECT id, CAST(date_trunc('month', fecha_venta) AS DATE) AS mes, idsucursal AS s, coalesce(total, 0) AS t FROM ventas),
old AS (
    SELECT a.mes, a.s, sum(a.t) AS antes, sum(CASE WHEN b.id IS NULL THEN a.t ELSE 0 END) AS gone,
           sum(CASE WHEN b.id IS NOT NULL AND (a.mes, a.s) IS DISTINCT FROM (b.mes, b.s) THEN a.t ELSE 0 END) AS away,
           sum(CASE WHEN b.id IS NOT NULL AND (a.mes, a.s) IS NOT DISTINCT FROM (b.mes, b.s) THEN b.t - a.t ELSE 0 END) AS fixed
    FROM a LEFT JOIN b ON a.id = b.id GROUP BY ALL
),
new AS (
    SELECT b.mes, b.s, sum(b.t) AS ahora, sum(CASE WHEN a.id IS NULL THEN b.t ELSE 0 END) AS fresh,
           sum(CASE WHEN a.id IS NOT NULL AND (a.mes, a.s) IS DISTINCT FROM (b.mes, b.s) THEN b.t ELSE 0 END) AS arrived
    FROM b LEFT JOIN a ON a.id = b.id GROUP BY ALL
),
cells AS (SELECT mes, s FROM a UNION SELECT mes, s FROM b)
SELECT c.mes, c.s AS idsucursal, coalesce(antes, 0) AS ventas_antes, coalesce(ahora, 0) AS ventas_ahora, coalesce(fresh, 0) AS agregadas,
       coalesce(gone, 0) AS eliminadas, coalesce(arrived, 0) - coalesce(away, 0) AS movidas, coalesce(fixed, 0) AS corregidas
FROM cells c
LEFT JOIN old ON old.mes IS NOT DISTINCT FROM c.mes AND old.s IS NOT DISTINCT FROM c.s
LEFT JOIN new ON new.mes IS NOT DISTINCT FROM c.mes AND new.s IS NOT DISTINCT FROM c.s
