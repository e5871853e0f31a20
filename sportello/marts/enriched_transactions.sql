SELECT m.* EXCLUDE (conto_id, registrato_il), conto_id, cliente_id, segmento, regione, pacchetto_id
FROM movimenti m JOIN conti USING (conto_id) JOIN clienti USING (cliente_id)
WHERE m.stato = 'COMPLETATO'
