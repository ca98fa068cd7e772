-- mail_domain_counts: Current users per mail domain.
WITH cur_user AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY record_offset DESC, topic_partition DESC) AS rn
    FROM user_changes
  ) WHERE rn = 1 AND ID IS NOT NULL
)
SELECT CASE WHEN mail LIKE '%@%' THEN lower(trim(split_part(mail, '@', -1))) END AS domain, count(*) AS users
FROM cur_user GROUP BY 1
