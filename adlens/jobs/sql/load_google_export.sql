SELECT * EXCLUDE (file_name, outcome) FROM (${parsed_lines}) WHERE outcome = 'loaded'
