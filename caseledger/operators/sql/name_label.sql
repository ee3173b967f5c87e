SELECT roster_id, name, replace(replace(name, ' de', ''), ' ', chr(10)) AS label FROM residents
