-- Each fixing valid until the next fixing date.
SELECT rate_date, lead(rate_date) OVER (ORDER BY rate_date) AS valid_until_date, eur_to_usd, chf_to_usd FROM fx_fixings
