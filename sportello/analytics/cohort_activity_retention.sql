WITH member_months AS (
    SELECT cliente_id, date_trunc('month', data_apertura)::DATE AS coorte,
           unnest(generate_series(coorte, DATE '2024-08-01', INTERVAL 1 MONTH)) AS mese
    FROM clienti
    WHERE data_apertura BETWEEN DATE '2022-01-01' AND DATE '2024-08-31'
), active AS (
    SELECT DISTINCT cliente_id, date_trunc('month', data_operazione) AS mese
    FROM movimenti m JOIN conti USING (conto_id)
    WHERE m.stato = 'COMPLETATO'
)
SELECT coorte, date_diff('month', coorte, mese) AS mesi_trascorsi, count(*) AS num_clienti,
       count(active.cliente_id) AS num_attivi, num_attivi / num_clienti AS tasso_attivita
FROM member_months LEFT JOIN active USING (cliente_id, mese)
GROUP BY coorte, mesi_trascorsi
