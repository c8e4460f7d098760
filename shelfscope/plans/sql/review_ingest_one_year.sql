-- The review table after loading 2017 and 2018 separately.
-- uses: review_ingest_all_years
SELECT * EXCLUDE (image) FROM review_ingest_all_years WHERE reviewYear IN (2017, 2018)
