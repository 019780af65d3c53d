-- Headline figures of every saved filter, each tried on every accident.
SELECT filter_id, count(accident_id) AS accidents,
       (coalesce(sum(deaths_24h), 0) + coalesce(sum(deaths_2_30d), 0))::BIGINT AS deaths,
       coalesce(sum(hurt), 0)::BIGINT AS injuries,
       sign(deaths + injuries) * coalesce((200 * abs(deaths + injuries) + accidents) // nullif(2 * accidents, 0), 0)
           / 100 AS casualties_per_accident,
       (SELECT count(*) FROM party_rows WHERE party_seq = 1) AS all_accidents
FROM saved_filters
LEFT JOIN (SELECT * RENAME (injuries AS hurt) FROM ${labelled_accidents})
  ON month >= least(coalesce(month_from, 1), coalesce(month_to, 12))
 AND month <= greatest(coalesce(month_from, 1), coalesce(month_to, 12))
 AND (coalesce(len(districts), 0) = 0 OR list_contains(districts, district))
 AND (coalesce(len(periods), 0) = 0 OR list_contains(periods, time_period))
 AND (coalesce(len(severities), 0) = 0 OR list_contains(severities, severity))
 AND (coalesce(len(vehicle_categories), 0) = 0 OR list_contains(vehicle_categories, vehicle_category))
GROUP BY filter_id
