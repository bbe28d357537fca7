SELECT * FROM {{domain_answers}}
