WITH spenders AS (
    SELECT cliente_id, max(data_operazione) AS data_ultima_spesa, count(*) AS num_spese,
           -sum(importo) AS tot_speso
    FROM movimenti m JOIN conti USING (conto_id) JOIN clienti USING (cliente_id)
    WHERE m.stato = 'COMPLETATO' AND importo < 0
      AND data_operazione BETWEEN DATE '2023-08-30' AND DATE '2024-08-30'
    GROUP BY cliente_id
)
SELECT *,
       1 + 5 * (rank() OVER (ORDER BY data_ultima_spesa) - 1) // count(*) OVER () AS score_recency,
       1 + 5 * (rank() OVER (ORDER BY num_spese) - 1) // count(*) OVER () AS score_frequency,
       1 + 5 * (rank() OVER (ORDER BY tot_speso) - 1) // count(*) OVER () AS score_monetary
FROM spenders
