SELECT * REPLACE (c_digo::BIGINT AS c_digo, qtd::BIGINT AS qtd) FROM detail_rows WHERE extracted_at IS NULL
