SELECT cliente_id,
       count(*) AS num_conti,
       count(*) FILTER (stato = 'ATTIVO') AS num_conti_attivi,
       sum(saldo) AS saldo_totale,
       sum(fido_accordato) AS fido_totale,
       min(data_apertura) AS data_primo_conto,
       max(data_apertura) AS data_ultimo_conto,
       2024 - year(data_primo_conto) AS anni_anzianita
FROM conti
GROUP BY cliente_id
