-- Four-week windows per device family, flagged where many reviews are negative.
-- uses: device_family_extracts, text_scores
SELECT family, date_trunc('week', reviewTime)::DATE - days AS window_start, count(*) AS reviews,
       count(*) FILTER (sentiment = 'negative') AS negative,
       reviews >= 20 AND 10 * negative >= 3 * reviews AS alert
FROM device_family_extracts JOIN text_scores ON reviewText IS NOT DISTINCT FROM text,
     unnest([0, 7, 14, 21]) AS earlier(days)
GROUP BY family, window_start
