CASE WHEN regexp_full_match($text, '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):\d\d')
     THEN try_strptime($text, '%d/%m/%Y %H:%M') END
