SELECT pacchetto_id, filed.*
FROM (SELECT DISTINCT pacchetto_id FROM clienti WHERE pacchetto_id IS NOT NULL) held,
LATERAL (
    SELECT count(*) AS num_reclami,
           count(*) FILTER (priorita IN ('ALTA', 'URGENTE')) AS num_reclami_critici,
           coalesce(sum(rimborso_importo), 0) AS tot_rimborsi_erogati,
           avg(soddisfazione) AS soddisfazione_media,
           count(*) FILTER (esito = 'ACCETTATO')
               / nullif(count(*) FILTER (r.stato = 'CHIUSO'), 0) AS tasso_accoglimento
    FROM reclami r JOIN clienti c USING (cliente_id)
    WHERE c.pacchetto_id = held.pacchetto_id
) filed
