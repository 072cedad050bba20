WITH occurrences AS ${letter_runs}
SELECT * FROM ${spelling_groups_of_occurrences}
