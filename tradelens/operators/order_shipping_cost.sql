SELECT orderid, sum(scheduled_net_cpo) AS scheduled_net_cpo, sum(true_cost_usd) AS true_cost_usd,
       sum(cashback) AS cashback, sum(be_esf_usd) AS be_esf_usd, sum(seller_rebate) AS seller_rebate,
       sum(scheduled_bpsf_usd) AS scheduled_bpsf_usd, sum(return_charged) AS return_charged
FROM shipping_costs GROUP BY orderid
