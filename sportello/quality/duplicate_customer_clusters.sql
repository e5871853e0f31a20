WITH RECURSIVE tidy AS (
    SELECT cliente_id, data_nascita, nullif(lower(trim(email, ' ')), '') AS email,
           nullif(lower(trim(nome, ' ')), '') AS nome,
           nullif(lower(trim(cognome, ' ')), '') AS cognome
    FROM clienti
), by_email AS (
    FROM tidy QUALIFY count(*) OVER (PARTITION BY email) <= 20
), by_name AS (
    FROM tidy QUALIFY count(*) OVER (PARTITION BY nome, cognome, data_nascita) <= 20
), links (a, b) AS MATERIALIZED (
    SELECT x.cliente_id, y.cliente_id FROM by_email x JOIN by_email y USING (email)
    UNION
    SELECT x.cliente_id, y.cliente_id
    FROM by_name x JOIN by_name y USING (nome, cognome, data_nascita)
), reached (cliente_id, other) AS (
    SELECT cliente_id, cliente_id FROM clienti
    UNION
    SELECT cliente_id, b FROM reached JOIN links ON other = a
)
SELECT r.cliente_id, min(other) AS persona_id, count(*) AS num_anagrafiche, sum(aum) AS aum_persona
FROM reached r JOIN clienti c ON c.cliente_id = other
GROUP BY r.cliente_id
