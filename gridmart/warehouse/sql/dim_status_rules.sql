SELECT status_id, status_text, coarse_group, presumed_group AS status_group,
       if(presumed_group LIKE 'Finished%', 'Classified', 'Not classified') AS finish_classification
FROM status_members
