WITH groups AS (
    SELECT segmento, tipo_operazione, count(*) AS n, list_sort(list(abs(importo))) AS sizes
    FROM movimenti m JOIN conti USING (conto_id) JOIN clienti USING (cliente_id)
    WHERE m.stato = 'COMPLETATO' AND importo IS NOT NULL
    GROUP BY segmento, tipo_operazione
)
SELECT segmento, tipo_operazione, n AS num_movimenti, sizes[(50 * n + 99) // 100] AS p50,
       sizes[(90 * n + 99) // 100] AS p90, sizes[(99 * n + 99) // 100] AS p99, sizes[n] AS massimo
FROM groups
