-- Each product's favorable and critical review with the most votes.
-- uses: graded_reviews
SELECT asin, band, votes, reviewTime, reviewerID, reviewText, overall
FROM graded_reviews
WHERE asin IS NOT NULL AND band IS NOT NULL AND votes > 0
QUALIFY row_number() OVER (
    PARTITION BY asin, band
    ORDER BY votes DESC, reviewTime DESC, reviewerID NULLS LAST, reviewText NULLS LAST, overall) = 1
