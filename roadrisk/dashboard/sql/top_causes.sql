-- The ten most frequent listed causes.
SELECT (row_number() OVER (ORDER BY count(*) DESC, cause_code))::INT AS cause_rank,
       cause_code, label AS cause_label, count(*) AS accidents
FROM ${whole_year_accidents} JOIN cause_labels ON code = cause_code
GROUP BY cause_code, label
ORDER BY cause_rank
LIMIT 10
