-- Punctual and late delivered reviews per week.
-- uses: delivered_reviews
SELECT week_start, count(*) FILTER (arrival - week_start < 14) AS on_time,
       count(*) FILTER (arrival - week_start >= 14) AS late,
       max(arrival - reviewTime)::INTEGER AS max_delay_days
FROM (SELECT *, date_trunc('week', reviewTime)::DATE AS week_start, delivered_at::DATE AS arrival
      FROM delivered_reviews)
GROUP BY week_start
