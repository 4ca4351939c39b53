SELECT user_id,
       (age - avg(age) OVER ()) / coalesce(nullif(stddev_samp(age) OVER (), 0), 1) AS age_z,
       (age - min(age) OVER ()) / greatest(max(age) OVER () - min(age) OVER (), 1) AS age_scaled,
       (logins - avg(logins) OVER ()) / coalesce(nullif(stddev_samp(logins) OVER (), 0), 1) AS logins_z,
       (logins - min(logins) OVER ()) / greatest(max(logins) OVER () - min(logins) OVER (), 1) AS logins_scaled,
       (tickets - avg(tickets) OVER ()) / coalesce(nullif(stddev_samp(tickets) OVER (), 0), 1) AS tickets_z,
       (tickets - min(tickets) OVER ()) / greatest(max(tickets) OVER () - min(tickets) OVER (), 1) AS tickets_scaled
FROM (SELECT user_id, age::BIGINT AS age, logins_30d::BIGINT AS logins, support_tickets::BIGINT AS tickets
      FROM user_profiles)
