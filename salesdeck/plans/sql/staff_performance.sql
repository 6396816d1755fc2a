-- Sales, orders and customers per staff member.
WITH aux AS (SELECT DISTINCT dominio, id, nombre FROM catalogos_aux),
dim_pairs AS (
    SELECT DISTINCT t.idcliente, t.idsucursal
    FROM configuracion_clientes_full t
    JOIN aux a ON a.dominio = 'tipo_cliente' AND a.id = t.idtipo
    WHERE t.idcliente IN (SELECT id FROM clientes_full) AND strip_accents(lower(a.nombre)) <> 'salon'
),
chan AS (
    SELECT idsucursal, idprosalon, arg_min(lower(etiqueta), (prioridad, lower(etiqueta))) AS etiqueta
    FROM reglas_canal GROUP BY idsucursal, idprosalon
),
cust_channel AS (
    SELECT p.idcliente, p.idsucursal, coalesce(ch.etiqueta, 'distribuidor') AS canal
    FROM dim_pairs p JOIN clientes_full c ON c.id = p.idcliente
    LEFT JOIN chan ch ON ch.idsucursal = p.idsucursal AND ch.idprosalon = c.idprosalon
),
s_all AS (
    SELECT v.*, coalesce(cc.canal, 'sin_asignar') AS canal
    FROM ventas v
    LEFT JOIN cust_channel cc ON cc.idcliente = v.idcliente_full AND cc.idsucursal = v.idsucursal
),
s AS (SELECT * FROM s_all WHERE year(fecha_venta) IN (2025, 2026)),
sp AS (SELECT * FROM s WHERE canal <> 'pruebas'),
pairs AS (SELECT DISTINCT idcliente, idsucursal FROM configuracion_clientes_full),
dir AS (SELECT t.idcliente, p.idsucursal, arg_min_null(p.nombre || ' ' || p.apellidos, p.id) AS director
        FROM (SELECT DISTINCT idcliente, iddirector FROM configuracion_clientes_full) t JOIN personal p ON p.id = t.iddirector AND p.rol = 'director' GROUP BY 1, 2),
eje AS (SELECT t.idcliente, t.idsucursal, arg_min_null(p.nombre || ' ' || p.apellidos, p.id) AS ejecutivo
        FROM configuracion_clientes_full t JOIN personal p ON p.id = t.idejecutivo AND p.rol = 'ejecutivo' GROUP BY 1, 2),
coo AS (SELECT t.idcliente, t.idsucursal, arg_min_null(p.nombre || ' ' || p.apellidos, p.id) AS coordinador
        FROM configuracion_clientes_full t JOIN personal p ON p.id = t.idcoordinador AND p.rol = 'coordinador' GROUP BY 1, 2),
x AS (SELECT v.idcliente_full, v.idsucursal, v.total, dir.director, eje.ejecutivo, coo.coordinador
      FROM ventas v JOIN cust_channel cc ON cc.idcliente = v.idcliente_full AND cc.idsucursal = v.idsucursal
      LEFT JOIN dir ON dir.idcliente = cc.idcliente AND dir.idsucursal = cc.idsucursal
      LEFT JOIN eje ON eje.idcliente = cc.idcliente AND eje.idsucursal = cc.idsucursal
      LEFT JOIN coo ON coo.idcliente = cc.idcliente AND coo.idsucursal = cc.idsucursal
      WHERE year(v.fecha_venta) IN (2025, 2026) AND cc.canal <> 'pruebas'),
u AS (SELECT 'director' AS rol, director AS nombre, idcliente_full, idsucursal, total FROM x WHERE director IS NOT NULL
      UNION ALL SELECT 'ejecutivo', ejecutivo, idcliente_full, idsucursal, total FROM x WHERE ejecutivo IS NOT NULL
      UNION ALL SELECT 'coordinador', coordinador, idcliente_full, idsucursal, total FROM x WHERE coordinador IS NOT NULL)
SELECT rol, nombre, count(DISTINCT (idcliente_full, idsucursal)) AS clientes, count(*) AS pedidos, sum(total) AS ventas FROM u GROUP BY 1, 2
