-- uses: listing_entries, latest_details
SELECT row_number() OVER (ORDER BY release_year DESC, crawl_id, entry_no) AS record_no,
    release_year, crawl_id, entry_no, movie_id, title, release_date
FROM listing_entries JOIN latest_details ON listing_entries.id = latest_details.movie_id
QUALIFY record_no <= 106632
