WITH turn_lists AS ${conversation_turn_lists}
SELECT * FROM ${prefixes_of_turn_lists}
