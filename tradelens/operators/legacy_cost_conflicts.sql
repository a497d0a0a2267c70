SELECT orderid, count(*) AS cost_rows, count(DISTINCT scheduled_net_cpo) AS distinct_costs,
       min(scheduled_net_cpo) AS min_cost, max(scheduled_net_cpo) AS max_cost
FROM shipping_costs_2020 GROUP BY orderid HAVING count(DISTINCT scheduled_net_cpo) >= 2
