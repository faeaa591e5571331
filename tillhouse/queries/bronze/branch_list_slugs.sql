SELECT run_id, item_no, perfil, filial FROM run_items
