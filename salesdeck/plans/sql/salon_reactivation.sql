-- Salons per month that bought again more than 90 days after their previous purchase date.
WITH days AS (SELECT DISTINCT idcliente_full AS salon, CAST(fecha_venta AS DATE) AS dia FROM ventas_menudeo
              WHERE idcliente_full IS NOT NULL AND fecha_venta IS NOT NULL),
back AS (
    SELECT CAST(date_trunc('month', d.dia) AS DATE) AS mes, d.salon
    FROM days d
    WHERE EXISTS (SELECT 1 FROM days p WHERE p.salon = d.salon AND p.dia < d.dia)
      AND NOT EXISTS (SELECT 1 FROM days p WHERE p.salon = d.salon AND p.dia < d.dia AND p.dia >= d.dia - 90)
),
months AS (SELECT CAST(m AS DATE) AS mes FROM range(DATE '2025-01-01', (SELECT CAST(date_trunc('month', max(fecha_venta)) AS DATE) FROM ventas_menudeo) + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(m))
SELECT months.mes, count(DISTINCT back.salon) AS salones_reactivados FROM months LEFT JOIN back ON back.mes = months.mes GROUP BY months.mes
