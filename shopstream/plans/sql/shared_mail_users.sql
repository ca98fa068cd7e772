-- shared_mail_users: Mail addresses shared by current users.
WITH cur_user AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY record_offset DESC, topic_partition DESC) AS rn
    FROM user_changes
  ) WHERE rn = 1 AND ID IS NOT NULL
)
SELECT lower(trim(mail)) AS mail, count(*) AS users, list_sort(list(ID)) AS ids
FROM cur_user WHERE mail IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
