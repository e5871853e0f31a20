SELECT cliente_id,
       count(*) AS num_reclami_totali,
       count(*) FILTER (stato = 'APERTO') AS num_reclami_aperti,
       count(*) FILTER (stato = 'IN_LAVORAZIONE') AS num_reclami_in_lavorazione,
       count(*) FILTER (stato = 'CHIUSO') AS num_reclami_chiusi,
       count(*) FILTER (priorita IN ('ALTA', 'URGENTE')) AS num_reclami_priorita_alta,
       count(*) FILTER (esito = 'ACCETTATO') AS num_accolti,
       count(*) FILTER (esito = 'RIFIUTATO') AS num_rifiutati,
       coalesce(sum(rimborso_importo), 0) AS tot_rimborsi,
       avg(soddisfazione) AS soddisfazione_media,
       max(data_apertura) AS data_ultimo_reclamo
FROM reclami
GROUP BY cliente_id
