SELECT * FROM loaded_facts
