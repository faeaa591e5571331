WITH RECURSIVE items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY filial, sale_date, n_venda) AS basket, c_digo
    FROM detail_history WHERE qtd > 0 AND sale_date IS NOT NULL AND n_venda IS NOT NULL AND c_digo IS NOT NULL
), common AS (
    SELECT *, count(*) OVER (PARTITION BY c_digo) AS n_own, max(basket) OVER () AS n_all
    FROM items QUALIFY n_own >= greatest(5, n_all * 0.001)
), sets AS (
    SELECT basket, [c_digo] AS members, n_own AS n_baskets, n_own / n_all AS expected, n_all FROM common
    UNION ALL
    SELECT basket, list_append(members, c_digo), count(*) OVER (PARTITION BY members, c_digo) AS n_together,
           expected * n_own / n_all, n_all
    FROM sets JOIN common USING (basket, n_all)
    WHERE c_digo > members[-1]
    QUALIFY n_together >= greatest(5, n_all * 0.001)
)
SELECT DISTINCT array_to_string(members, ',') AS products, len(members) AS set_size, n_baskets,
       n_baskets / n_all / expected AS lift
FROM sets WHERE len(members) > 1
