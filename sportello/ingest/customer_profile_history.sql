WITH effective AS (
    SELECT DISTINCT ON (cliente_id, variato_il) *
    FROM clienti_variazioni
    ORDER BY variazione_id DESC
), turning_points AS (
    SELECT *
    FROM effective
    WINDOW log AS (PARTITION BY cliente_id ORDER BY variato_il)
    QUALIFY operazione = 'D' OR lag(operazione, 1, 'D') OVER log = 'D'
         OR stato IS DISTINCT FROM lag(stato) OVER log
         OR segmento IS DISTINCT FROM lag(segmento) OVER log
         OR pacchetto_id IS DISTINCT FROM lag(pacchetto_id) OVER log
), periods AS (
    SELECT *, lead(variato_il) OVER (PARTITION BY cliente_id ORDER BY variato_il) AS valido_al
    FROM turning_points
)
SELECT cliente_id, row_number() OVER (PARTITION BY cliente_id ORDER BY variato_il) AS versione,
       stato, segmento, pacchetto_id, variato_il AS valido_dal, valido_al
FROM periods
WHERE operazione <> 'D'
