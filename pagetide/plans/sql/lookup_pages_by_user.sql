SELECT * FROM {{user_answers}}
