-- Date of each customer's first fully paid sale per branch.
SELECT idcliente_full AS idcliente, idsucursal, min(CAST(fecha_venta AS DATE)) AS primer_compra_pagada
FROM ventas
WHERE idcliente_full IS NOT NULL AND adeudo = 0 AND fecha_venta IS NOT NULL
GROUP BY idcliente_full, idsucursal
