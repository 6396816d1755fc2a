-- Customers registered more than once: groups linked by shared telephone numbers or e-mail addresses.
WITH RECURSIVE uses AS (
    SELECT id, 't' || right(regexp_replace(telefono, '[^0-9]', '', 'g'), 10) AS way
    FROM clientes_full WHERE length(regexp_replace(telefono, '[^0-9]', '', 'g')) >= 10
    UNION ALL
    SELECT id, 'e' || lower(regexp_replace(email, '^\s+|\s+$', '', 'g'))
    FROM clientes_full WHERE regexp_full_match(regexp_replace(email, '^\s+|\s+$', '', 'g'), '[^@\s]+@[^@\s]+')
),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM uses a JOIN uses b USING (way)),
reached AS (
    SELECT id, id AS other FROM clientes_full
    UNION
    SELECT r.id, l.b FROM reached r JOIN links l ON l.a = r.other
)
SELECT id AS idcliente, min(other) AS idgrupo, count(*) AS clientes
FROM reached GROUP BY id HAVING count(*) > 1
