-- uses: country_totals
SELECT row_number() OVER (ORDER BY profit_percentage DESC NULLS LAST, country)::INTEGER AS place, *
FROM country_totals
QUALIFY place <= 10
