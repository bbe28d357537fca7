SELECT * FROM {{page_answers}}
