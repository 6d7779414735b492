SELECT * EXCLUDE (outcome) FROM judged_lines WHERE outcome = 'accepted'
