WITH ex AS (SELECT grass_date, exchange_rate FROM fx_rates WHERE grass_region = 'VN' AND grass_date >= DATE '2015-01-01')
SELECT grass_date, exchange_rate FROM ex
