list_transform(
    regexp_extract_all(',' || $line, ',("[^"]*"|[^,]*)', 1),
    lambda field: nullif(regexp_replace(field, '^"(.*)"$$', '\1'), ''))
