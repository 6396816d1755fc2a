-- One channel label per branch and business code; lowest priority wins.
WITH r AS (SELECT idsucursal, idprosalon, prioridad, lower(etiqueta) AS etiqueta FROM reglas_canal)
SELECT idsucursal, idprosalon, arg_min(etiqueta, (prioridad, etiqueta)) AS etiqueta, CAST(count(*) AS BIGINT) AS reglas
FROM r GROUP BY idsucursal, idprosalon
