SELECT * FROM {{entries_of_one_run}}
