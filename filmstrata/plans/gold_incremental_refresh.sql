-- bronze: bronze_with_arrivals
-- uses: country_totals
SELECT * FROM country_totals
