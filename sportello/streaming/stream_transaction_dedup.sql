SELECT DISTINCT * EXCLUDE (registrato_il)
FROM movimenti
