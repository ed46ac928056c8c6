SELECT * FROM saved_turns s WHERE NOT EXISTS (SELECT 1 FROM drop_list d WHERE d.document_ref = s.document_ref)
