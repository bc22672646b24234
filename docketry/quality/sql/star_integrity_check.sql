SELECT * FROM {{key_integrity name=demographic}}
UNION ALL SELECT * FROM {{key_integrity name=offence}}
UNION ALL SELECT * FROM {{key_integrity name=outcome}}
UNION ALL SELECT * FROM {{key_integrity name=region}}
