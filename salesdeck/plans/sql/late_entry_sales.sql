-- Sales entered more than 30 days after their date, per branch and month of sale.
WITH d AS (
    SELECT idsucursal, total, CAST(fecha_venta AS DATE) AS fecha,
           DATE '1970-01-01' + CAST(floor(quantile_cont(CAST(fecha_venta AS DATE) - DATE '1970-01-01', 0.5)
               OVER (PARTITION BY CAST(floor(id / 200.0) AS BIGINT))) AS INTEGER) AS entrada
    FROM ventas WHERE fecha_venta IS NOT NULL
),
l AS (SELECT *, entrada - fecha AS delay FROM d)
SELECT idsucursal, CAST(date_trunc('month', fecha) AS DATE) AS mes, count(*) AS ventas, sum(total) AS total,
       CAST(max(delay) AS INTEGER) AS dias_max
FROM l WHERE delay > 30 AND fecha BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
GROUP BY 1, 2
