CASE WHEN regexp_full_match($text, '\d\d/\d\d/\d{4}') THEN try_strptime($text, '%d/%m/%Y')::DATE END
