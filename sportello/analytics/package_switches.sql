WITH effective AS (
    SELECT DISTINCT ON (cliente_id, variato_il) *
    FROM clienti_variazioni
    ORDER BY variazione_id DESC
), switches AS (
    SELECT cliente_id, date_trunc('month', variato_il)::DATE AS mese,
           lag(pacchetto_id) OVER log AS pacchetto_da, pacchetto_id AS pacchetto_a
    FROM effective
    WINDOW log AS (PARTITION BY cliente_id ORDER BY variato_il)
    QUALIFY operazione <> 'D' AND lag(operazione) OVER log <> 'D'
        AND pacchetto_da IS DISTINCT FROM pacchetto_a
)
SELECT mese, pacchetto_da, pacchetto_a, count(*) AS num_passaggi,
       count(DISTINCT cliente_id) AS num_clienti,
       sum(coalesce(b.canone_mensile, 0)) - sum(coalesce(a.canone_mensile, 0)) AS delta_canone
FROM switches
LEFT JOIN pacchetti a ON a.pacchetto_id = pacchetto_da
LEFT JOIN pacchetti b ON b.pacchetto_id = pacchetto_a
GROUP BY mese, pacchetto_da, pacchetto_a
