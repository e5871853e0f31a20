-- Every column of the mart but its load time.
WITH held AS (
    SELECT cliente_id, count(*) AS accounts, count(*) FILTER (stato = 'ATTIVO') AS active,
           sum(saldo) AS balance, sum(fido_accordato) AS overdraft, min(data_apertura) AS opened
    FROM conti
    GROUP BY cliente_id
), recent AS (
    SELECT cliente_id, m.*, tipo_operazione = 'ACCREDITO_STIPENDIO' AS salary,
           categoria = 'INVESTMENT' AS investment
    FROM movimenti m JOIN conti USING (conto_id)
    WHERE data_operazione >= DATE '2023-08-30'
), activity AS (
    SELECT cliente_id, count(*) AS n, max(data_operazione) AS latest, sum(importo) AS net,
           sum(greatest(importo, 0)) AS credits, sum(least(importo, 0)) AS debits,
           count(*) FILTER (tipo_operazione = 'PAGAMENTO_CARTA') AS cards,
           count(*) FILTER (salary) AS salaries, count(*) FILTER (investment) AS investments,
           sum(CASE WHEN salary THEN importo ELSE 0 END) AS earned,
           -sum(CASE WHEN investment THEN importo ELSE 0 END) AS invested
    FROM recent
    GROUP BY cliente_id
), favourite AS (
    SELECT DISTINCT ON (cliente_id) cliente_id, categoria
    FROM recent
    WHERE stato = 'COMPLETATO' AND importo < 0
    GROUP BY cliente_id, categoria
    ORDER BY sum(importo), categoria NULLS LAST
), filed AS (
    SELECT cliente_id, count(*) AS complaints, count(*) FILTER (stato = 'APERTO') AS still_open,
           count(*) FILTER (priorita IN ('ALTA', 'URGENTE')) AS grave,
           sum(rimborso_importo) AS refunds, avg(soddisfazione) AS satisfaction
    FROM reclami
    GROUP BY cliente_id
)
SELECT cliente_id, c.nome, cognome, data_nascita, 2024 - year(data_nascita) AS eta,
       genere, citta, regione, email, stato AS stato_cliente, c.segmento,
       pacchetto_id, p.nome AS pacchetto_nome, canone_mensile,
       data_apertura, aum, reddito_annuo, score_credito,
       accounts AS num_conti, active AS num_conti_attivi, balance AS saldo_totale,
       overdraft AS fido_totale, 2024 - year(opened) AS anni_anzianita,
       n AS num_movimenti_12m, credits AS tot_entrate_12m, debits AS tot_uscite_12m,
       net AS saldo_netto_12m, salaries AS num_stipendi, earned AS tot_stipendi,
       cards AS num_pag_carta, investments AS num_investimenti, invested AS tot_investimenti,
       latest AS data_ultimo_movimento, categoria AS categoria_spesa_top,
       coalesce(complaints, 0) AS num_reclami_totali, coalesce(still_open, 0) AS num_reclami_aperti,
       coalesce(grave, 0) AS num_reclami_priorita_alta, coalesce(refunds, 0) AS tot_rimborsi,
       satisfaction AS soddisfazione_media,
       CASE WHEN aum >= 500000 THEN 'HIGH_VALUE' WHEN aum >= 100000 THEN 'MID_VALUE'
            WHEN aum >= 10000 THEN 'MASS_AFFLUENT' ELSE 'MASS' END AS value_tier,
       CASE WHEN grave >= 2 THEN 'HIGH' WHEN complaints >= 3 THEN 'MEDIUM'
            WHEN complaints >= 1 THEN 'LOW' ELSE 'NONE' END AS churn_risk_reclami,
       CASE WHEN latest IS NULL THEN 'DORMANT'
            WHEN latest < DATE '2024-02-29' THEN 'INATTIVO'
            WHEN n >= 50 THEN 'MOLTO_ATTIVO' WHEN n >= 10 THEN 'ATTIVO'
            ELSE 'POCO_ATTIVO' END AS engagement_status
FROM clienti c
LEFT JOIN pacchetti p USING (pacchetto_id)
LEFT JOIN held USING (cliente_id)
LEFT JOIN activity USING (cliente_id)
LEFT JOIN favourite USING (cliente_id)
LEFT JOIN filed USING (cliente_id)
