WITH holders AS (
    SELECT pacchetto_id, count(*) FILTER (stato <> 'CHIUSO') AS staying,
           count(*) FILTER (stato = 'CHIUSO') AS gone
    FROM clienti
    GROUP BY pacchetto_id
), cards AS (
    SELECT pacchetto_id, -sum(importo) AS spend
    FROM movimenti m JOIN conti USING (conto_id) JOIN clienti USING (cliente_id)
    WHERE m.stato = 'COMPLETATO' AND tipo_operazione = 'PAGAMENTO_CARTA'
      AND data_operazione >= DATE '2023-08-30'
    GROUP BY pacchetto_id
), refunds AS (
    SELECT pacchetto_id, sum(rimborso_importo) AS refunded
    FROM reclami r JOIN clienti USING (cliente_id)
    WHERE r.data_apertura >= DATE '2023-08-30'
    GROUP BY pacchetto_id
)
SELECT pacchetto_id,
       coalesce(12 * staying * canone_mensile, 0) AS revenue_attiva,
       coalesce(12 * gone * canone_mensile, 0) AS revenue_persa,
       coalesce(spend, 0) AS spesa_carta,
       coalesce(round(spend * cashback_pct * 0.01, 2), 0) AS costo_cashback,
       coalesce(refunded, 0) AS tot_rimborsi,
       revenue_attiva - costo_cashback - tot_rimborsi AS margine
FROM pacchetti
LEFT JOIN holders USING (pacchetto_id)
LEFT JOIN cards USING (pacchetto_id)
LEFT JOIN refunds USING (pacchetto_id)
