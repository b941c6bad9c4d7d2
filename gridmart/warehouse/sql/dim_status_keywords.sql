SELECT status_id, status_text, keyword_group AS status_group,
       if(keyword_group LIKE 'Finished%', 1, 0) AS is_classified
FROM status_members
