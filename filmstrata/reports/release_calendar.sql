-- uses: films
WITH months AS (
    SELECT year, month(release_date) AS number, month_name, count(*) AS releases FROM films GROUP BY ALL
)
SELECT year,
    sum(if(number = 1, releases, 0))::BIGINT AS january,
    sum(if(number = 2, releases, 0))::BIGINT AS february,
    sum(if(number = 3, releases, 0))::BIGINT AS march,
    sum(if(number = 4, releases, 0))::BIGINT AS april,
    sum(if(number = 5, releases, 0))::BIGINT AS may,
    sum(if(number = 6, releases, 0))::BIGINT AS june,
    sum(if(number = 7, releases, 0))::BIGINT AS july,
    sum(if(number = 8, releases, 0))::BIGINT AS august,
    sum(if(number = 9, releases, 0))::BIGINT AS september,
    sum(if(number = 10, releases, 0))::BIGINT AS october,
    sum(if(number = 11, releases, 0))::BIGINT AS november,
    sum(if(number = 12, releases, 0))::BIGINT AS december,
    sum(releases)::BIGINT AS total,
    first(month_name ORDER BY releases DESC, number) AS busiest_month
FROM months
GROUP BY year
