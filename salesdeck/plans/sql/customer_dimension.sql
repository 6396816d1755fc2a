-- One row per non-salon customer and branch with contact, geography, staff, terms, first paid sale date, company and channel.
WITH aux AS (SELECT DISTINCT dominio, id, nombre FROM catalogos_aux),
q AS (
    SELECT t.*, a.nombre AS tipo
    FROM configuracion_clientes_full t
    JOIN aux a ON a.dominio = 'tipo_cliente' AND a.id = t.idtipo
    WHERE t.idcliente IN (SELECT id FROM clientes_full)
      AND strip_accents(lower(a.nombre)) <> 'salon'
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY idcliente, idsucursal ORDER BY
        cuota_inicial ASC NULLS LAST, cuota ASC NULLS LAST, descuento_pct ASC NULLS LAST, idtipo ASC NULLS LAST,
        idnivel ASC NULLS LAST, iddirector ASC NULLS LAST, idejecutivo ASC NULLS LAST, idcoordinador ASC NULLS LAST) AS rn
    FROM q
),
chosen AS (SELECT * FROM ranked WHERE rn = 1),
pairs AS (SELECT DISTINCT idcliente, idsucursal FROM configuracion_clientes_full),
dir AS (
    SELECT t.idcliente, p.idsucursal, arg_min_null(p.nombre || ' ' || p.apellidos, p.id) AS director
    FROM (SELECT DISTINCT idcliente, iddirector FROM configuracion_clientes_full) t
    JOIN personal p ON p.id = t.iddirector AND p.rol = 'director'
    GROUP BY t.idcliente, p.idsucursal
),
eje AS (
    SELECT t.idcliente, t.idsucursal, arg_min_null(p.nombre || ' ' || p.apellidos, p.id) AS ejecutivo
    FROM configuracion_clientes_full t JOIN personal p ON p.id = t.idejecutivo AND p.rol = 'ejecutivo'
    GROUP BY t.idcliente, t.idsucursal
),
coo AS (
    SELECT t.idcliente, t.idsucursal, arg_min_null(p.nombre || ' ' || p.apellidos, p.id) AS coordinador
    FROM configuracion_clientes_full t JOIN personal p ON p.id = t.idcoordinador AND p.rol = 'coordinador'
    GROUP BY t.idcliente, t.idsucursal
),
first_paid AS (
    SELECT idcliente_full AS idcliente, idsucursal, min(CAST(fecha_venta AS DATE)) AS d
    FROM ventas WHERE idcliente_full IS NOT NULL AND adeudo = 0 AND fecha_venta IS NOT NULL
    GROUP BY idcliente_full, idsucursal
),
chan AS (
    SELECT idsucursal, idprosalon, arg_min(lower(etiqueta), (prioridad, lower(etiqueta))) AS etiqueta
    FROM reglas_canal GROUP BY idsucursal, idprosalon
)
SELECT k.idcliente, k.tipo, c.nombre || ' ' || c.apellidos AS nombre_cliente, c.telefono, c.email,
       pa.nombre AS pais, mu.nombre AS municipio, es.nombre AS estado, rm.nombre AS regioncomercial_municipio,
       rg.nombre AS regioncomercial, c.colonia, c.calle_numero, c.cp, zp.nombre AS zona_ps,
       c.zona AS zona_cliente, c.status AS status_cliente, dir.director, eje.ejecutivo, coo.coordinador,
       k.cuota_inicial, c.fecha_ingreso, k.cuota, k.descuento_pct AS descuento, fp.d AS fecha_pago_primer_compra,
       k.idsucursal, CASE k.idsucursal WHEN 1 THEN 'AVN' WHEN 2 THEN 'ANQ' END AS empresa, c.idprosalon,
       coalesce(ch.etiqueta, 'distribuidor') AS filtro_tipo_distribuidor
FROM chosen k
JOIN clientes_full c ON c.id = k.idcliente
LEFT JOIN aux pa ON pa.dominio = 'pais' AND pa.id = c.idpais
LEFT JOIN aux mu ON mu.dominio = 'municipio' AND mu.id = c.idmunicipio
LEFT JOIN aux es ON es.dominio = 'estado' AND es.id = c.idestado
LEFT JOIN aux rm ON rm.dominio = 'region' AND rm.id = c.idmunicipio
LEFT JOIN aux rg ON rg.dominio = 'region' AND rg.id = c.idregion
LEFT JOIN aux zp ON zp.dominio = 'zona_ps' AND zp.id = c.idzonaps
LEFT JOIN dir ON dir.idcliente = k.idcliente AND dir.idsucursal = k.idsucursal
LEFT JOIN eje ON eje.idcliente = k.idcliente AND eje.idsucursal = k.idsucursal
LEFT JOIN coo ON coo.idcliente = k.idcliente AND coo.idsucursal = k.idsucursal
LEFT JOIN first_paid fp ON fp.idcliente = k.idcliente AND fp.idsucursal = k.idsucursal
LEFT JOIN chan ch ON ch.idsucursal = k.idsucursal AND ch.idprosalon = c.idprosalon
