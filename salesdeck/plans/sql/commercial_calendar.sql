-- The commercial calendar, unchanged.
SELECT * FROM calendario_comercial
