SELECT kind, date_slice, city_name, experience, agent_count, file_id, upload_count
FROM archive_winners
UNPIVOT (agent_count FOR experience IN (experience_0_3, experience_3_6, experience_6_plus))
