WITH series AS (
    SELECT conto_id, tipo_operazione, importo, list_sort(list(DISTINCT data_operazione)) AS dates
    FROM movimenti
    WHERE stato = 'COMPLETATO' AND importo < 0 AND conto_id IS NOT NULL
      AND data_operazione <= DATE '2024-08-30'
    GROUP BY ALL
)
SELECT conto_id, tipo_operazione, importo, len(dates) AS num_pagamenti,
       len([i FOR i IN range(1, len(dates)) IF dates[i + 1] - dates[i] BETWEEN 26 AND 35])
           AS num_intervalli_mensili,
       dates[1] AS data_primo, dates[-1] AS data_ultimo,
       DATE '2024-08-30' - dates[-1] <= 35 AS in_corso
FROM series
WHERE num_pagamenti >= 4 AND 4 * num_intervalli_mensili >= 3 * (num_pagamenti - 1)
