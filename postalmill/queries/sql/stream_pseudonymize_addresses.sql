SELECT addr_id, entered_at, a.codigo, e.cod_cidade, rua_hash
FROM ({{addresses_with_tokens}}) a JOIN ({{enrich_addresses}}) e USING (addr_id)
