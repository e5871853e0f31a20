SELECT pacchetto_id,
       count(*) AS num_clienti_totali,
       count(nullif(stato, 'CHIUSO')) AS num_clienti_attivi,
       count(*) FILTER (stato = 'CHIUSO') AS num_clienti_churned,
       sum(aum) AS aum_totale,
       avg(aum) AS aum_medio,
       sum(reddito_annuo) AS reddito_totale,
       avg(score_credito) AS score_medio,
       min(data_apertura) AS data_prima_sottoscrizione,
       max(data_apertura) AS data_ultima_sottoscrizione
FROM clienti
GROUP BY pacchetto_id
HAVING pacchetto_id IS NOT NULL
