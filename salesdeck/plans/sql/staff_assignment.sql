-- Director, executive and coordinator names per customer and branch.
WITH pairs AS (SELECT DISTINCT idcliente, idsucursal FROM configuracion_clientes_full),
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
)
SELECT pairs.idcliente, pairs.idsucursal, dir.director, eje.ejecutivo, coo.coordinador
FROM pairs
LEFT JOIN dir ON dir.idcliente = pairs.idcliente AND dir.idsucursal = pairs.idsucursal
LEFT JOIN eje ON eje.idcliente = pairs.idcliente AND eje.idsucursal = pairs.idsucursal
LEFT JOIN coo ON coo.idcliente = pairs.idcliente AND coo.idsucursal = pairs.idsucursal
