WITH last_change AS (
    SELECT DISTINCT ON (cliente_id) *
    FROM clienti_variazioni
    WHERE variato_il < TIMESTAMP '2024-08-31'
    ORDER BY variato_il DESC, variazione_id DESC
), compared AS (
    SELECT l.*, c.cliente_id IS NOT NULL AS registered, concat_ws(',',
        CASE WHEN l.nome IS DISTINCT FROM c.nome THEN 'nome' END,
        CASE WHEN l.cognome IS DISTINCT FROM c.cognome THEN 'cognome' END,
        CASE WHEN l.data_nascita IS DISTINCT FROM c.data_nascita THEN 'data_nascita' END,
        CASE WHEN l.genere IS DISTINCT FROM c.genere THEN 'genere' END,
        CASE WHEN l.citta IS DISTINCT FROM c.citta THEN 'citta' END,
        CASE WHEN l.regione IS DISTINCT FROM c.regione THEN 'regione' END,
        CASE WHEN l.email IS DISTINCT FROM c.email THEN 'email' END,
        CASE WHEN l.stato IS DISTINCT FROM c.stato THEN 'stato' END,
        CASE WHEN l.segmento IS DISTINCT FROM c.segmento THEN 'segmento' END,
        CASE WHEN l.pacchetto_id IS DISTINCT FROM c.pacchetto_id THEN 'pacchetto_id' END,
        CASE WHEN l.data_apertura IS DISTINCT FROM c.data_apertura THEN 'data_apertura' END,
        CASE WHEN l.aum IS DISTINCT FROM c.aum THEN 'aum' END,
        CASE WHEN l.reddito_annuo IS DISTINCT FROM c.reddito_annuo THEN 'reddito_annuo' END,
        CASE WHEN l.score_credito IS DISTINCT FROM c.score_credito THEN 'score_credito' END
    ) AS differing
    FROM last_change l LEFT JOIN clienti c USING (cliente_id)
)
SELECT cliente_id, variazione_id, variato_il,
       CASE WHEN operazione = 'D' AND registered THEN 'NOT_DELETED'
            WHEN operazione = 'D' THEN 'OK'
            WHEN NOT registered THEN 'NOT_REGISTERED'
            WHEN differing <> '' THEN 'DIFFERENT'
            ELSE 'OK' END AS verdetto,
       CASE WHEN verdetto = 'DIFFERENT' THEN differing END AS colonne
FROM compared
