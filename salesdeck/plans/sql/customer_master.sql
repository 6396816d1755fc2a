-- One record per group of customers that share a telephone number or e-mail address.
WITH RECURSIVE valid AS (
    SELECT *,
           CASE WHEN length(regexp_replace(telefono, '[^0-9]', '', 'g')) >= 10
                THEN right(regexp_replace(telefono, '[^0-9]', '', 'g'), 10) END AS numero,
           CASE WHEN regexp_full_match(regexp_replace(email, '^\s+|\s+$', '', 'g'), '[^@\s]+@[^@\s]+')
                THEN lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) END AS correo
    FROM clientes_full
),
links AS (
    SELECT a.id AS a, b.id AS b FROM valid a JOIN valid b ON a.numero = b.numero
    UNION
    SELECT a.id, b.id FROM valid a JOIN valid b ON a.correo = b.correo
),
reached AS (
    SELECT id, id AS other FROM clientes_full
    UNION
    SELECT r.id, l.b FROM reached r JOIN links l ON l.a = r.other
),
masters AS (SELECT id, min(other) AS idmaestro FROM reached GROUP BY id),
people AS (
    SELECT v.*, m.idmaestro, row_number() OVER (PARTITION BY m.idmaestro ORDER BY fecha_ingreso DESC NULLS LAST, v.id) AS n
    FROM valid v JOIN masters m USING (id)
),
orders AS (
    SELECT m.idmaestro, count(*) AS pedidos, sum(total) AS ventas, min(fecha_venta) AS primera, max(fecha_venta) AS ultima
    FROM ventas s JOIN masters m ON m.id = s.idcliente_full GROUP BY 1
),
visits AS (SELECT m.idmaestro, count(*) AS tickets FROM ventas_menudeo t JOIN masters m ON m.id = t.idcliente_full GROUP BY 1),
contacts AS (
    SELECT idmaestro, count(*) AS registros,
           max(CASE WHEN n = 1 THEN nombre END) AS nombre, max(CASE WHEN n = 1 THEN apellidos END) AS apellidos,
           arg_min(telefono, n) FILTER (WHERE numero IS NOT NULL) AS telefono,
           arg_min(email, n) FILTER (WHERE correo IS NOT NULL) AS email
    FROM people GROUP BY idmaestro
)
SELECT c.idmaestro, registros, nombre, apellidos, telefono, email, coalesce(pedidos, 0) AS pedidos,
       CAST(coalesce(ventas, 0) AS DECIMAL(28, 2)) AS ventas, CAST(primera AS DATE) AS primera_compra,
       CAST(ultima AS DATE) AS ultima_compra, coalesce(tickets, 0) AS tickets
FROM contacts c LEFT JOIN orders USING (idmaestro) LEFT JOIN visits USING (idmaestro)
