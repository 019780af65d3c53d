-- The feed without its copies, with each record's date.
SELECT DISTINCT *, if(roc_year BETWEEN -1910 AND 8088, try(make_date(roc_year + 1911, month, day)), NULL) AS date
FROM party_feed
