-- One row per non-salon customer across branches with the first retail purchase date.
WITH aux AS (SELECT DISTINCT dominio, id, nombre FROM catalogos_aux),
q AS (
    SELECT t.*, a.nombre AS tipo
    FROM configuracion_clientes_full t
    JOIN aux a ON a.dominio = 'tipo_cliente' AND a.id = t.idtipo
    WHERE t.idcliente IN (SELECT id FROM clientes_full)
      AND strip_accents(lower(a.nombre)) <> 'salon'
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY idcliente ORDER BY idsucursal ASC NULLS LAST,
        cuota_inicial ASC NULLS LAST, cuota ASC NULLS LAST, descuento_pct ASC NULLS LAST, idtipo ASC NULLS LAST,
        idnivel ASC NULLS LAST, iddirector ASC NULLS LAST, idejecutivo ASC NULLS LAST, idcoordinador ASC NULLS LAST) AS rn
    FROM q
),
chosen AS (SELECT * FROM ranked WHERE rn = 1),
dir AS (
    SELECT t.idcliente, arg_min_null(p.nombre || ' ' || p.apellidos, p.id) AS director
    FROM configuracion_clientes_full t JOIN personal p ON p.id = t.iddirector AND p.rol = 'director'
    GROUP BY t.idcliente
),
eje AS (
    SELECT t.idcliente, arg_min_null(p.nombre || ' ' || p.apellidos, p.id) AS ejecutivo
    FROM configuracion_clientes_full t JOIN personal p ON p.id = t.idejecutivo AND p.rol = 'ejecutivo'
    GROUP BY t.idcliente
),
coo AS (
    SELECT t.idcliente, arg_min_null(p.nombre || ' ' || p.apellidos, p.id) AS coordinador
    FROM configuracion_clientes_full t JOIN personal p ON p.id = t.idcoordinador AND p.rol = 'coordinador'
    GROUP BY t.idcliente
),
first_retail AS (
    SELECT idcliente_full AS idcliente, min(CAST(fecha_venta AS DATE)) AS d
    FROM ventas_menudeo WHERE idcliente_full IS NOT NULL GROUP BY idcliente_full
)
SELECT k.idcliente, k.tipo, c.nombre || ' ' || c.apellidos AS nombre_cliente, c.telefono, c.email,
       pa.nombre AS pais, mu.nombre AS municipio, es.nombre AS estado, rm.nombre AS regioncomercial,
       c.colonia, c.calle_numero, c.cp, c.idprosalon, zp.nombre AS zona_ps,
       c.zona AS zona_cliente, c.status AS status_cliente, dir.director, eje.ejecutivo, coo.coordinador,
       k.cuota_inicial, c.fecha_ingreso, c.status AS status, k.cuota, k.descuento_pct AS descuento,
       fr.d AS primer_compra, CAST(NULL AS VARCHAR) AS nivel, k.idsucursal
FROM chosen k
JOIN clientes_full c ON c.id = k.idcliente
LEFT JOIN aux pa ON pa.dominio = 'pais' AND pa.id = c.idpais
LEFT JOIN aux mu ON mu.dominio = 'municipio' AND mu.id = c.idmunicipio
LEFT JOIN aux es ON es.dominio = 'estado' AND es.id = c.idestado
LEFT JOIN aux rm ON rm.dominio = 'region' AND rm.id = c.idmunicipio
LEFT JOIN aux zp ON zp.dominio = 'zona_ps' AND zp.id = c.idzonaps
LEFT JOIN dir ON dir.idcliente = k.idcliente
LEFT JOIN eje ON eje.idcliente = k.idcliente
LEFT JOIN coo ON coo.idcliente = k.idcliente
LEFT JOIN first_retail fr ON fr.idcliente = k.idcliente
