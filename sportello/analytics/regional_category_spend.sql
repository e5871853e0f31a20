WITH cells AS (
    SELECT regione, categoria, -sum(importo) AS tot_speso, count(DISTINCT cliente_id) AS num_clienti
    FROM movimenti m JOIN conti USING (conto_id) JOIN clienti USING (cliente_id)
    WHERE m.stato = 'COMPLETATO' AND importo < 0 AND data_operazione >= DATE '2023-08-30'
    GROUP BY regione, categoria
)
SELECT *, rank() OVER (PARTITION BY regione ORDER BY tot_speso DESC) AS posizione,
       tot_speso / sum(tot_speso) OVER (PARTITION BY regione) AS quota,
       quota / (sum(tot_speso) OVER (PARTITION BY categoria) / sum(tot_speso) OVER ()) AS indice
FROM cells
