-- bronze: bronze_with_arrivals
-- uses: silver_build
SELECT * FROM silver_build
