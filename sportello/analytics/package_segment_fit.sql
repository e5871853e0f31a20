SELECT pacchetto_id, c.segmento AS segmento_cliente, p.segmento AS segmento_pacchetto,
       coalesce(c.segmento = p.segmento, false) AS in_target,
       count(DISTINCT cliente_id) AS num_clienti,
       num_clienti / sum(num_clienti) OVER (PARTITION BY pacchetto_id) AS quota,
       count(DISTINCT cliente_id) FILTER (c.stato = 'CHIUSO') / num_clienti AS churn_rate,
       count(reclamo_id) / num_clienti AS reclami_per_cliente,
       avg(soddisfazione) AS soddisfazione_media
FROM clienti c JOIN pacchetti p USING (pacchetto_id) LEFT JOIN reclami USING (cliente_id)
GROUP BY pacchetto_id, c.segmento, p.segmento
