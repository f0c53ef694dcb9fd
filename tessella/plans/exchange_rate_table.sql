-- One exchange rate per currency and year.
WITH p AS (
    SELECT currency, year, arg_max(rate, row_index) AS rate FROM fx_rates
    WHERE source = 'primary' AND rate IS NOT NULL AND rate <> 0 AND year BETWEEN 2000 AND 2035 GROUP BY 1, 2
), s AS (
    SELECT currency, year, arg_max(rate, row_index) AS rate FROM fx_rates
    WHERE source = 'supplement' AND rate IS NOT NULL AND rate <> 0 GROUP BY 1, 2
)
SELECT coalesce(p.currency, s.currency) AS currency, coalesce(p.year, s.year) AS year,
       coalesce(p.rate, s.rate) AS rate, CASE WHEN p.rate IS NOT NULL THEN 'primary' ELSE 'supplement' END AS source
FROM p FULL OUTER JOIN s ON p.currency = s.currency AND p.year = s.year
